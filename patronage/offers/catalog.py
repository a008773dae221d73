"""Build the current item catalog from the property change log, and resolve the category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.functions.sql import listed, named
from patronage.functions.text import full_match, parse_id
from patronage.operators.hierarchy import resolve_ancestors

# Maps each attribute column used for offers to its property name in the change log.
PROPERTY_NAMES = {
    "category_value": "categoryid",
    "available_value": "available",
    "price_value": "790",
}

# Structs compare field by field with nulls first, so max picks the latest change and breaks ties by the greater string.
_LATEST_VALUE_SQL = "max(struct(recorded_ms, property_value))"


def latest_properties(changes_df: DataFrame) -> DataFrame:
    """Return the latest value and the number of versions of each item property."""
    deduplicated_df = changes_df.groupBy("item_id", "property_name", "recorded_ms").agg(
        *named(property_value="max(property_value)")
    )
    latest_df = deduplicated_df.groupBy("item_id", "property_name").agg(
        *named(newest=_LATEST_VALUE_SQL, versions="count(*)")
    )
    return latest_df.select(
        "item_id",
        "property_name",
        "newest.property_value",
        "newest.recorded_ms",
        "versions",
    )


def build_item_snapshot(changes_df: DataFrame) -> DataFrame:
    """Return each item's latest category, availability and price, unparsed. ``changes_df`` may be a stream."""
    latest_value_exprs = {
        column: f"({_LATEST_VALUE_SQL} FILTER (WHERE property_name = '{name}')).property_value"
        for column, name in PROPERTY_NAMES.items()
    }
    filtered_df = changes_df.filter(
        f"property_name IN ({listed(PROPERTY_NAMES.values())})"
    )
    return filtered_df.groupBy("item_id").agg(
        *named(**latest_value_exprs, updated_ms="max(recorded_ms)")
    )


def build_item_catalog(changes_df: DataFrame) -> DataFrame:
    """Parse each item's latest ``category_id``, ``is_available`` and ``price``; malformed IDs and prices become null."""
    price_sql = f"if({full_match('price_value', 'n[0-9]+[.][0-9]+')}, try_cast(substring(price_value, 2) AS double), NULL)"
    return build_item_snapshot(changes_df).select(
        "item_id",
        *named(
            category_id=parse_id("category_value"),
            is_available="available_value <=> '1'",
            price=price_sql,
        ),
    )


def build_category_lineages(tree_df: DataFrame) -> DataFrame:
    """Return each category's ``status`` and ``lineage`` (the category itself and all its ancestors)."""
    return resolve_ancestors(tree_df, "category_id", "parent_id")


def build_category_paths(lineages_df: DataFrame) -> DataFrame:
    """Return the root, depth and path of each category; these are null if it is not connected to a root."""
    paths_df = lineages_df.selectExpr(
        "category_id", "status", "if(status = 'rooted', lineage, NULL) AS path"
    )
    return paths_df.selectExpr(
        "category_id",
        "status",
        "path[0] AS root_id",
        "array_size(path) AS depth",
        "path",
    )
