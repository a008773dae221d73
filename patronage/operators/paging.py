"""Deterministic pagination of large listings."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from patronage.functions.sql import literal, named
from patronage.operators.ordering import with_rank

ALL_LISTING = "all"


def paginate_listings(
    df: DataFrame,
    key: str,
    segment: str,
    detail_cols: Sequence[str] = (),
    page_size: int = 50,
) -> DataFrame:
    """Assign each key a page in both the 'all' listing and its segment's listing, ordered by key."""
    entries = df.selectExpr(
        f"explode(array({literal(ALL_LISTING)}, {segment})) AS listing",
        key,
        *detail_cols,
    )
    return with_rank(entries, [key], ["listing"]).select(
        "listing",
        key,
        *detail_cols,
        *named(
            page_no=f"(rank - 1) div {page_size} + 1",
            place=f"int((rank - 1) % {page_size} + 1)",
            total="group_size",
            total_pages=f"(group_size + {page_size - 1}) div {page_size}",
        ),
    )


def page_filter(
    segments: Collection[str], listing: str | None = None, page_no: int | None = None
) -> str:
    """Return a SQL predicate for a listing, a page or both. Raise on an unknown segment or a page below 1."""
    if listing not in (None, ALL_LISTING, *segments):
        raise ValueError(
            f"unknown segment {listing!r}; choose from {[ALL_LISTING, *segments]}"
        )
    if page_no is not None and page_no < 1:
        raise ValueError(f"pages count from 1, not {page_no}")
    filters = {"listing": listing, "page_no": page_no}
    return (
        " AND ".join(
            f"{name} = {literal(value)}"
            for name, value in filters.items()
            if value is not None
        )
        or "true"
    )
