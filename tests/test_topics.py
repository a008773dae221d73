"""Tests for product topics and customer-topic affinities."""

import itertools

import numpy as np

from patronage.retail import jobs
from patronage.retail.topics import get_product_descriptions, assign_topics
from tests.support import assert_same_rows, connect_duckdb, read_report, read_stage

TOPIC_AFFINITIES_SQL = """
    SELECT customer_id, topic, list_sort(list(DISTINCT stock_code)) AS stock_codes, sum(line_total) AS spend,
           spend / sum(spend) OVER (PARTITION BY customer_id) AS affinity,
           row_number() OVER (PARTITION BY customer_id ORDER BY round(spend, 2) DESC, topic) = 1 AS is_main
    FROM ${clv_clean_lines} JOIN products USING (stock_code) GROUP BY customer_id, topic"""


def test_topics_group_similar_descriptions_and_affinities_match_reference_sql(
    spark, data_dir, tmp_path
):
    affinities = jobs.product_topic_affinity(spark, data_dir, str(tmp_path)).toArrow()
    duck = connect_duckdb(data_dir)
    duck.register("products", products := read_stage(tmp_path, "topics/products"))
    assert_same_rows(duck, affinities, TOPIC_AFFINITIES_SQL)
    with_text = products.dropna()
    assert (
        sorted(set(with_text.topic)) == list(range(1, with_text.topic.max() + 1))
        and with_text.topic.max() >= 10
    )
    pairs = itertools.combinations(
        zip(with_text.topic, map(set, with_text.text.str.split())), 2
    )
    same_topic, has_common_word = np.array(
        [(a[0] == b[0], bool(a[1] & b[1])) for a, b in pairs]
    ).T
    assert has_common_word[same_topic].mean() >= 1.5 * has_common_word.mean()
    for row in read_report(tmp_path, "topics/reports/topics"):
        texts = products.text[products.topic == row["topic"]]
        assert row["products"] == len(texts) and set(row["typical_words"] or ()) <= set(
            texts.str.cat(sep=" ").split()
        )


def test_uses_most_frequent_description_and_one_topic_per_text_for_small_corpus(spark):
    values_sql = "('1', ' mug'), ('1', 'Mug '), ('1', 'CUP'), ('2', 'b'), ('2', 'a'), ('3', ''), ('3', NULL), ('4', 'MUG')"
    products = get_product_descriptions(
        spark.sql(f"VALUES {values_sql}, ('4', ' '), ('4', ' ')").toDF(
            "stock_code", "description"
        )
    )
    assert sorted(assign_topics(products).collect()) == [
        ("1", "MUG", 2),
        ("2", "A", 1),
        ("3", None, 0),
        ("4", "MUG", 2),
    ]
    assert assign_topics(products.filter("text IS NULL")).collect() == [("3", None, 0)]
