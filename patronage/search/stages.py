"""Persisted stages for the search jobs. Each directory has its own index, rebuilt only when its source changes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from patronage.offers.events import get_active_visitors, aggregate_pair_activity
from patronage.plans import stage
from patronage.plans.run import Run
from patronage.retail.periods import DateRange
from patronage.search.index import MAX_SUGGESTIONS, build_index
from patronage.value.features import get_purchases_until


def _get_customer_ids(run: Run) -> DataFrame:
    observation_period = DateRange.named("observation", run.setting)
    return (
        get_purchases_until(run.read("retail_lines"), observation_period)
        .filter(observation_period.holds)
        .select("customer_id")
    )


def _get_visitor_ids(run: Run) -> DataFrame:
    return get_active_visitors(aggregate_pair_activity(run.read("visitor_events")))


# Searchable ids: customers with a predicted value, and visitors active enough for personalized offers.
DIRECTORIES = {"customer": _get_customer_ids, "visitor": _get_visitor_ids}


@stage.table(
    "search/{directory}_ids",
    rules={"complete": f"size(suggestions) <> least(matches, {MAX_SUGGESTIONS})"},
)
def directory_index(run: Run, directory: str) -> DataFrame:
    """Build the index for one directory, sorted within each file so that lookups benefit from data skipping."""
    return build_index(
        DIRECTORIES[directory](run)
        .toDF("id")
        .selectExpr("id", f"'{directory}' AS directory")
    )


def get_combined_index(run: Run) -> DataFrame:
    """Return the union of all directory indexes."""
    return reduce(
        DataFrame.union,
        run.together(
            *(partial(directory_index, directory=name) for name in DIRECTORIES)
        ),
    )
