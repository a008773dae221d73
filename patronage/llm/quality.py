"""Score document quality from the text and, using hierarchical empirical Bayes, from the document's source.

A logistic classifier over language-agnostic text statistics provides per-document evidence. The prior is
the posterior of the document's source group: the corpus-wide rate is updated with the rest of the host,
and then with the rest of the path. How strongly a sparse group shrinks toward its parent level is
estimated from the between-group variance at that level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract,
)

from patronage.functions.sql import literal, named
from patronage.functions.statistics import sigmoid
from patronage.llm.arrays import encode_words, rebatch_by_size
from patronage.llm.url_rules import parse_host_and_path
from patronage.models.logistic import LogisticModel, fit_logistic
from patronage.operators.skew import broadcast_if_small
from patronage.plans.execution import materialize

# Each pattern defines one statistic: the fraction of a text's words that match it.
_WORD_TYPE_PATTERNS = {
    "plain_words": r"^\p{L}[\p{Ll}\p{Lo}\p{M}]*[.,;:?]?$",
    "letterless_words": r"^\P{L}+$",
    "shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "symbol_runs": r"[^\p{L}\p{N}]{2}",
    "sentence_ends": r"[.!?。]$",
    "short_words": r"^\p{L}{1,3}$",
}
TEXT_STATISTIC_NAMES = (
    *_WORD_TYPE_PATTERNS,
    "size",
    "brevity",
    "word_length",
    "variety",
    "top_word",
    "echoes",
    "repeated_lines",
)
_MAX_PRIOR_STRENGTH = 1e6
_PROBABILITY_EPSILON = 1e-6


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    def sum_per_text(
        row_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts))

    vocabulary, word_ids, row_ids = encode_words(pc.utf8_split_whitespace(texts))
    word_counts = sum_per_text(row_ids)
    row_word_keys, term_freqs = np.unique(row_ids << 32 | word_ids, return_counts=True)
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, row_word_keys >> 32, term_freqs)
    counts = {
        word_type: sum_per_text(
            row_ids,
            pc.match_substring_regex(vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )[word_ids],
        )
        for word_type, pattern in _WORD_TYPE_PATTERNS.items()
    }
    counts |= {
        "word_length": sum_per_text(
            row_ids, np.log1p(pc.utf8_length(vocabulary).to_numpy())[word_ids]
        ),
        "variety": sum_per_text(row_word_keys >> 32),
        "top_word": max_term_freq,
        "echoes": sum_per_text(
            row_ids[1:], (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
        ),
    }
    _, line_ids, line_row_ids = encode_words(pc.split_pattern(texts, "\n"))
    distinct_lines = sum_per_text(np.unique(line_row_ids << 32 | line_ids) >> 32)
    # Scale fractions by 10 so that any one of them can determine the prediction despite regularization.
    values = {
        name: 10 * count / np.maximum(word_counts, 1) for name, count in counts.items()
    } | {
        "repeated_lines": 10
        * (1 - distinct_lines / np.maximum(sum_per_text(line_row_ids), 1)),
        "size": np.log1p(word_counts),
        "brevity": 10 * np.exp(-word_counts / 30),
    }
    return pa.StructArray.from_arrays(
        [values[name] for name in TEXT_STATISTIC_NAMES], TEXT_STATISTIC_NAMES
    )


def text_statistics(text: str) -> Column:
    """Return a struct of the ``TEXT_STATISTIC_NAMES`` statistics over the full text, treating null as empty."""

    @arrow_udf(
        f"struct<{', '.join(f'{name}: double' for name in TEXT_STATISTIC_NAMES)}>"
    )
    def text_statistics_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [_compute_text_statistics(batch["text"]) for batch in batches]
        )

    return text_statistics_udf(make_valid_utf8(coalesce(text, lit(""))))


def site_levels(url: str) -> list[Column]:
    """Return the source hierarchy of a crawled page: its host and the first directory of its path."""
    host, path = parse_host_and_path(url)
    return [host, regexp_extract(path, "^/[^/]*/", 0)]


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the parent level's prior strength, in documents, from the overdispersion of the rates in ``groups``.

    For beta-binomial counts, Pearson's statistic exceeds its degrees of freedom in proportion to the
    intraclass correlation, which is 1 / (strength + 1).
    """
    rate = "sum(good) / sum(docs)"
    parents = groups.groupBy("parent").agg(
        *named(
            excess=f"try_divide(sum(good * good / docs) - sum(good) * {rate}, {rate} * (1 - {rate})) - (count(*) - 1)",
            room="sum(docs) - sum(double(docs) * docs) / sum(docs) - (count(*) - 1)",
        )
    )
    (correlation,) = (
        parents.filter("excess IS NOT NULL")
        .selectExpr("try_divide(sum(excess), sum(room))")
        .first()
    )
    return 1 / float(np.clip(correlation or 0.0, 1 / _MAX_PRIOR_STRENGTH, 0.5)) - 1


def _with_priors(df: DataFrame, num_levels: int) -> DataFrame:
    """Add ``priors``: the expected rate of good documents in the corpus and then at each level of ``place``.

    Each level excludes the document's group at the next level, and the last excludes the document itself
    (leave-one-out), so no evidence is counted twice.
    """
    (global_rate,) = df.selectExpr(
        "(coalesce(sum(evidence), 0) + 1) / (count(*) + 2)"
    ).first()
    groups = df.select(*named(parent="place", docs="1L", good="evidence"))
    strengths = {}
    for level in reversed(range(num_levels)):
        totals = groups.groupBy(*named(place="parent")).agg(
            *named(docs="sum(docs)", good="sum(good)")
        )
        groups = materialize(totals.withColumn("parent", F.slice("place", 1, level)))
        strengths[level] = _estimate_prior_strength(groups)
        counts = broadcast_if_small(
            groups.select("place", "docs", "good").toDF(
                "at", f"docs_{level}", f"good_{level}"
            )
        )
        df = df.withColumn("at", F.slice("place", 1, level + 1)).join(counts, "at")
    df = df.select(
        "*", *named(**{f"docs_{num_levels}": "1", f"good_{num_levels}": "evidence"})
    )
    priors = [literal(global_rate)]
    for level in range(num_levels):
        good_count, doc_count = (
            f"{name}_{level} - {name}_{level + 1}" for name in ("good", "docs")
        )
        strength = literal(strengths[level])
        priors.append(
            f"({strength} * {priors[-1]} + {good_count}) / ({strength} + {doc_count})"
        )
    return df.withColumn("priors", array(*map(expr, priors)))


def _log_odds(probability: str) -> str:
    clipped = f"least(greatest({probability}, {literal(_PROBABILITY_EPSILON)}), {literal(1 - _PROBABILITY_EPSILON)})"
    return f"ln({clipped} / (1 - {clipped}))"


def score_quality(
    docs: DataFrame, labels: DataFrame, levels: Sequence[Column | str]
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of being good), text-only ``text_score`` and ``priors``.

    ``labels`` gives a ``label`` of 1 (good) or 0 for some ``doc_id`` values; conflicting labels are averaged, and
    all labelled documents train the classifier. ``levels`` is the source hierarchy, coarsest first, as returned by
    :func:`site_levels`. Every document contributes to its groups' priors, by its label or else its text score.

    Null text is treated as empty, and a null level forms its own group. Rows with null or duplicate ids are kept.
    Without labels, every ``text_score`` is 0.5. Extra columns are ignored, and empty input gives empty output.
    """
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(label="avg(label)"))
    )
    group_key = array(*(concat(level).cast("string") for level in levels))
    doc_stats = docs.select(
        "doc_id", group_key.alias("place"), text_statistics("text").alias("statistics")
    )
    features_df = materialize(
        doc_stats.join(doc_labels, "doc_id", "left").select(
            "doc_id", "place", "label", "statistics.*"
        )
    )
    train_df = materialize(
        features_df.filter("label IS NOT NULL").select("label", *TEXT_STATISTIC_NAMES)
    )
    (base_rate,) = train_df.selectExpr("avg(label)").first()
    model = (
        LogisticModel(0.0, {})
        if base_rate is None
        else fit_logistic(train_df, TEXT_STATISTIC_NAMES, "label")
    )

    scored_df = features_df.select(
        "doc_id", "place", "label", *named(text_score=model.probability())
    )
    priors_df = _with_priors(
        materialize(scored_df.withColumn("evidence", coalesce("label", "text_score"))),
        len(levels),
    )
    # The classifier's odds include the training base rate, so replace it with the source group's prior.
    log_likelihood_ratio = f"{_log_odds('text_score')} - {_log_odds(literal(0.5 if base_rate is None else base_rate))}"
    score = sigmoid(f"{log_likelihood_ratio} + {_log_odds('element_at(priors, -1)')}")
    return priors_df.select("doc_id", *named(score=score), "text_score", "priors")
