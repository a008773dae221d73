"""Search jobs. Each reads the tables in ``data_dir``; jobs with the same ``output_dir`` share one persisted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.sql import literal
from patronage.plans.run import Run
from patronage.search import stages
from patronage.search.index import look_up_searches
from patronage.sources.tables import read_requests


def id_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the search index: the match count and the 50 smallest matching ids for every id substring."""
    return stages.get_combined_index(Run(spark, data_dir, output_dir))


def id_search_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the search text of each 'customer' request in the persisted customer and visitor indexes."""
    searches = read_requests(spark, data_dir, "customer").selectExpr(
        "request_id",
        f"explode({literal(list(stages.DIRECTORIES))}) AS directory",
        "trim(typed_id) AS search_text",
    )
    return look_up_searches(searches, id_search_index(spark, data_dir, output_dir))
