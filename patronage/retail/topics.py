"""Cluster products into topics by description and compute each customer's spend per topic.

Descriptions are encoded as L2-normalized binary TF-IDF vectors and clustered with k-means. They are deduplicated
before training, so identical descriptions get the same topic and best sellers do not bias the centroids.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame

from patronage.functions.money import (
    to_micros,
    micros_to_rounded_amount,
    micros_to_amount,
)
from patronage.functions.sql import literal, named
from patronage.models.boosting import partition_deterministically
from patronage.operators.ordering import first_per_group, ordered_list, top_per_group
from patronage.operators.rules import build_range_rules
from patronage.operators.skew import join_skewed_dimension
from patronage.operators.splits import SEED
from patronage.plans import stage
from patronage.plans.execution import materialize
from patronage.plans.run import Run
from patronage.retail.cleaning import PAID_CLEANING

NUM_TOPICS = 24
_DISTINCT_WORDS_EXPR = r"array_distinct(regexp_extract_all(text, '\\S+', 0))"
_NUM_TOP_WORDS = 5


def get_product_descriptions(lines_df: DataFrame) -> DataFrame:
    """Return the most frequent trimmed, uppercased description per ``stock_code`` as ``text``, or null if none."""
    description_counts_df = lines_df.groupBy(
        "stock_code", *named(text="nullif(upper(trim(description)), '')")
    ).count()
    return first_per_group(
        description_counts_df, ["stock_code"], "text IS NULL, count DESC, text"
    ).drop("count")


def _cluster_texts(texts_df: DataFrame, num_texts: int, num_topics: int) -> DataFrame:
    if num_texts <= num_topics:
        return texts_df.selectExpr("text", "text AS cluster")
    pipeline_stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=2**15, binary=True
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(
            predictionCol="cluster",
            k=num_topics,
            initMode="random",
            maxIter=15,
            seed=SEED,
        ),
    ]
    tokenized_df = partition_deterministically(
        texts_df.selectExpr("text", f"{_DISTINCT_WORDS_EXPR} AS words"),
        ["text"],
        num_texts,
    )
    return materialize(
        Pipeline(stages=pipeline_stages)
        .fit(tokenized_df)
        .transform(tokenized_df)
        .select("text", "cluster")
    )


def assign_topics(products_df: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Add ``topic`` to materialized products: consecutive IDs from 1 to at most ``num_topics``, or 0 for null text."""
    texts_df = materialize(products_df.select("text").dropna().distinct())
    clustered_df = _cluster_texts(texts_df, texts_df.count(), num_topics)
    (cluster_ids,) = clustered_df.selectExpr("sort_array(collect_set(cluster))").first()
    text_topics_df = clustered_df.select(
        "text", *named(topic=f"int(array_position({literal(cluster_ids)}, cluster))")
    )
    return join_skewed_dimension(
        products_df, text_topics_df, "text", "left"
    ).selectExpr(*products_df.columns, "coalesce(topic, 0) AS topic")


def compute_topic_affinities(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute products bought, spend and share of spend per customer and topic, flagging each customer's top topic."""
    product_spend_df = lines_df.groupBy("customer_id", "stock_code").agg(
        *named(amount=f"sum({to_micros('quantity * price')})")
    )
    by_topic = join_skewed_dimension(
        product_spend_df, products_df.select("stock_code", "topic"), "stock_code"
    ).groupBy("customer_id", "topic")
    return by_topic.agg(
        *named(stock_codes="sort_array(collect_list(stock_code))", amount="sum(amount)")
    ).select(
        "customer_id",
        "topic",
        "stock_codes",
        *named(
            spend=micros_to_amount("amount"),
            affinity="try_divide(amount, sum(amount) OVER (PARTITION BY customer_id))",
            is_main=f"row_number() OVER (PARTITION BY customer_id ORDER BY {micros_to_rounded_amount('amount')} DESC, topic) = 1",
        ),
    )


def _get_paid_purchases(run: Run) -> DataFrame:
    return run.once(
        "topics/lines",
        lambda run_view: materialize(
            PAID_CLEANING.purchases(
                run_view.read("retail_lines"), "description", "country"
            )
        ),
    )


@stage.table("topics/products")
def product_topics(run: Run) -> DataFrame:
    """Build the table of products with their description and assigned topic."""
    return assign_topics(
        materialize(get_product_descriptions(_get_paid_purchases(run)))
    )


@stage.table("topics/affinities", rules=build_range_rules(affinity=(0, 1)))
def affinities(run: Run) -> DataFrame:
    """Build the table of each customer's affinity to the topics they purchased from."""
    return compute_topic_affinities(_get_paid_purchases(run), product_topics(run))


@stage.report("topics/reports/topics")
def topics_report(run: Run) -> DataFrame:
    """Report each topic's product count, customer count and top words, ranked by frequency and exclusivity."""
    products_df = product_topics(run)
    word_counts_df = (
        products_df.selectExpr("topic", f"explode({_DISTINCT_WORDS_EXPR}) AS word")
        .groupBy("topic", "word")
        .count()
    )
    word_scores_df = word_counts_df.selectExpr(
        "*", "count * count / sum(count) OVER (PARTITION BY word) AS merit"
    )
    top_words_by_topic = top_per_group(
        word_scores_df, ["topic"], "merit DESC, word", _NUM_TOP_WORDS
    ).groupBy("topic")
    return (
        products_df.groupBy("topic")
        .agg(*named(products="count(*)"))
        .join(
            affinities(run).groupBy("topic").agg(*named(customers="count(*)")), "topic"
        )
        .join(
            top_words_by_topic.agg(*named(typical_words=ordered_list("word", "rank"))),
            "topic",
            "left",
        )
    )
