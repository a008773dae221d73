"""Deterministic monetary sums that do not depend on the order of addition.

Amounts are represented as whole micros (millionths) stored in doubles. Sums are exact up to nine billion
currency units, so ranks and rounded cents are reproducible across runs; larger sums lose precision in the
sixteenth digit instead of overflowing. This is several times cheaper than decimal arithmetic.
"""


def to_micros(amount: str) -> str:
    """Convert an amount to whole micros for exact summation."""
    return f"rint(({amount}) * 1e6)"


def micros_to_amount(micros: str) -> str:
    """Convert micros to currency units."""
    return f"(({micros}) / 1e6)"


def micros_to_rounded_amount(micros: str) -> str:
    """Convert micros to currency units, rounded half up to cents. Null (an empty sum) becomes 0."""
    return f"(round(coalesce({micros}, 0D) / 1e4) / 100)"
