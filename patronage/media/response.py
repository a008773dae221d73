"""SQL expressions for the revenue response to spend: adstock (carry-over), then saturation (diminishing returns)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

CHANNELS = ("tv", "ooh", "print", "facebook", "search")
LAGS = 8
MAX_STEADY_ALPHA = 0.99


def _polynomial_sql(coefficients: Sequence[str], alpha: str) -> str:
    return reduce(
        lambda acc, coefficient: f"({coefficient} + {alpha} * {acc})",
        reversed(coefficients),
    )


def decayed_mean(spends: Sequence[str], alpha: str) -> str:
    """Return the mean of eight weekly spends, ordered oldest first and weighted by ``alpha`` ** lag."""
    return f"({_polynomial_sql(spends[::-1], alpha)} / {_polynomial_sql(['1D'] * LAGS, alpha)})"


def adstock(recent_spend: str, alpha: str) -> str:
    """Apply :func:`decayed_mean` to an array of the last eight weeks' spend."""
    return decayed_mean([f"{recent_spend}[{i}]" for i in range(LAGS)], alpha)


def decay_weights(alpha: str) -> str:
    """Return the :func:`adstock` weights for lags 0 to 7, which sum to 1."""
    return f"transform(sequence(0, {LAGS - 1}), age -> pow({alpha}, age) / {_polynomial_sql(['1D'] * LAGS, alpha)})"


def steady_state(spend: str, alpha: str) -> str:
    """Return the long-run, unnormalised adstock for a constant spend."""
    return f"({spend} / (1 - least({alpha}, {MAX_STEADY_ALPHA}D)))"


def saturation(adstocked_spend: str, lam: str) -> str:
    """Return the fraction of a channel's maximum effect that is reached; ``lam`` is the half-saturation point."""
    return f"({adstocked_spend} / ({adstocked_spend} + {lam}))"


def channel_pivot_aggregates(agg_func: str, value: str) -> dict[str, str]:
    """Build aggregates that pivot ``channel`` into one column per channel, defaulting to 0 for missing channels."""
    return {
        channel: f"coalesce({agg_func}(if(channel = '{channel}', {value}, NULL)), 0D)"
        for channel in CHANNELS
    }
