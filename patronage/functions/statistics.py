"""Statistical SQL expressions that handle degenerate input safely."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from patronage.functions.sql import flag, literal

# Numerator and denominator coefficients, highest power first, of Wichura's (1988) normal quantile approximations.
_CENTRAL_QUANTILE_COEFFS = (
    (2509.0809287301227, 33430.575583588128, 67265.770927008701, 45921.953931549871)
    + (13731.693765509461, 1971.5909503065514, 133.14166789178438, 3.3871328727963666),
    (5226.4952788528546, 28729.085735721943, 39307.895800092711, 21213.794301586596)
    + (5394.1960214247511, 687.18700749205791, 42.313330701600911, 1.0),
)
_TAIL_QUANTILE_COEFFS = (
    (
        7.7454501427834141e-4,
        0.022723844989269185,
        0.24178072517745061,
        1.2704582524523684,
    )
    + (3.6478483247632046, 5.7694972214606914, 4.6303378461565453, 1.4234371107496836),
    (
        1.0507500716444168e-9,
        5.4759380849953449e-4,
        0.015198666563616457,
        0.14810397642748007,
    )
    + (0.68976733498510000, 1.6763848301838038, 2.0531916266377588, 1.0),
)


def is_non_constant(value: str) -> str:
    """Build an aggregate that checks for more than one distinct value. Unlike a variance check, this is exact."""
    return f"min({value}) < max({value})"


def pearson(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation, which is null if either input is constant."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({is_non_constant(x)} AND {is_non_constant(y)}, greatest(-1D, least(1D, {coefficient})), NULL)"


def equal_frequency_bin(rank: str, row_count: str, num_bins: int) -> str:
    """Return the 1-based quantile bin of a rank among ``row_count`` rows.

    Remainder rows are spread across the bins, whereas ``ntile`` puts them in the first bins.
    """
    return f"int(greatest(1, ({num_bins} * ({rank} - 1) + {row_count} - 2) div greatest({row_count} - 1, 1)))"


def count_edges_below(value: str, edges: Iterable[float], inclusive: bool) -> str:
    """Count the bin edges below the value, including edges equal to it if ``inclusive``."""
    comparison = ">=" if inclusive else ">"
    return (
        "("
        + (
            " + ".join(flag(f"{value} {comparison} {literal(edge)}") for edge in edges)
            or "0"
        )
        + ")"
    )


def argmax(values: str) -> str:
    """Return the 0-based index of the first occurrence of an array's maximum."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def seeded_uniform(seed: int, *keys: str) -> str:
    """Derive a uniform value in (0, 1) from the seed and keys, independent of partitioning and task retries."""
    return f"((shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}), 12) + 0.5D) / {2**52})"


def seeded_normal(seed: int, *keys: str) -> str:
    """Derive a deterministic standard normal value from the seed and keys (Box-Muller transform)."""
    radius = seeded_uniform(seed, *keys, "'radius'")
    angle = seeded_uniform(seed, *keys, "'angle'")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def _rational_polynomial(
    coefficients: tuple[Sequence[float], Sequence[float]], x: str
) -> str:
    numerator, denominator = (
        reduce(lambda acc, coeff: f"({acc} * {x} + {coeff})", map(literal, polynomial))
        for polynomial in coefficients
    )
    return f"{numerator} / {denominator}"


def normal_quantile(probability: str) -> str:
    """Return the standard normal quantile, accurate to double precision for probabilities at least 1e-11 from 0 and 1."""
    offset = f"({probability} - 0.5D)"
    central = _rational_polynomial(
        _CENTRAL_QUANTILE_COEFFS, f"(0.180625D - {offset} * {offset})"
    )
    tail = _rational_polynomial(
        _TAIL_QUANTILE_COEFFS,
        f"(sqrt(-ln(least({probability}, 1 - {probability}))) - 1.6D)",
    )
    return (
        f"if(abs({offset}) <= 0.425D, {offset} * {central}, signum({offset}) * {tail})"
    )
