"""Toxicity scoring with a classifier trained only on confirmed toxic documents and unlabelled text.

Moderation provides positive (toxic) labels but no negative (clean) ones. Non-negative
positive-unlabelled learning (Kiryo et al., 2017) needs no negatives: given the class prior, the loss on
clean text is the loss on all text minus the prior times the loss on toxic text.

A document's terms are its lowercased words and their stems, which cover inflections not seen in training.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from patronage.functions.sql import literal, named
from patronage.llm.arrays import encode_words, rebatch_by_size, sizes_to_offsets
from patronage.llm.corpus import sample_by_key, select_valid_utf8_texts
from patronage.llm.descent import minimize_adam, sigmoid
from patronage.operators.skew import BROADCAST_BYTES
from patronage.plans.execution import materialize, repartition_for_compute

_STEM_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"
# Term counts are length-normalized in texts much longer than this, which can contain any word by chance.
_TYPICAL_WORD_COUNT = 200
_L2_PENALTY = 0.02


def _words(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Like :func:`encode_words`, but with one vocabulary of full words and one per stem length (null if too short)."""
    vocabulary, word_ids, row_ids = encode_words(pc.utf8_split_whitespace(texts))
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION).cast(pa.string())
    forms = [normalized]
    for stem_length in _STEM_LENGTHS:
        stem = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), "*", ""
        )
        forms.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(normalized), stem_length), stem, None
            )
        )
    return forms, word_ids, row_ids


def _count_terms(texts: pa.Array, terms: pa.Array | None = None):
    """Return the terms (inferred if not given), each text's word count, and sparse (row, term, count) arrays."""
    forms, word_ids, row_ids = _words(texts)
    all_forms = pa.concat_arrays(forms)
    if terms is None:
        encoded = all_forms.dictionary_encode()
        terms = encoded.dictionary
        term_ids = encoded.indices
    else:
        term_ids = pc.index_in(all_forms, terms)
    matches = []
    for form_term_ids in np.split(term_ids.fill_null(-1).to_numpy(), len(forms)):
        positions = np.flatnonzero((form_term_ids >= 0)[word_ids])
        matches.append(row_ids[positions] << 32 | form_term_ids[word_ids[positions]])
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    return (
        terms,
        np.bincount(row_ids, minlength=len(texts)),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        counts,
    )


def _count_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return partial document frequencies: the number of ``docs`` containing each ``term``, per batch."""

    def count_batches(batches):
        for batch in rebatch_by_size(batches, "text"):
            terms, _, _, columns, _ = _count_terms(batch["text"])
            yield pa.record_batch(
                {"term": terms, "docs": np.bincount(columns, minlength=len(terms))}
            )

    return docs.select("text").mapInArrow(count_batches, "term string, docs long")


def _extract_features(texts: pa.Array, terms: pa.Array) -> pa.RecordBatch:
    """Encode each text as a sparse vector of length-normalized term counts."""
    _, word_counts, rows, columns, counts = _count_terms(texts, terms)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32)
    return pa.record_batch(
        {
            "columns": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(
                offsets, counts / (1 + word_counts[rows] / _TYPICAL_WORD_COUNT)
            ),
        }
    )


class _DesignMatrix:
    """A sparse feature matrix. The first element of a weight vector is the intercept."""

    def __init__(self, features: pa.RecordBatch | pa.Table):
        self.size = len(features)
        self._rows = np.repeat(
            np.arange(self.size), pc.list_value_length(features["columns"]).to_numpy()
        )
        self._columns, self._values = (
            pc.list_flatten(features[name]).to_numpy() for name in ("columns", "values")
        )

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        return weights[0] + np.bincount(
            self._rows, weights[1:][self._columns] * self._values, self.size
        )

    def mean_gradient(self, grads: np.ndarray, n_terms: int) -> np.ndarray:
        return (
            np.append(
                grads.sum(),
                np.bincount(self._columns, grads[self._rows] * self._values, n_terms),
            )
            / self.size
        )


_RiskFunction = Callable[[np.ndarray], np.ndarray]


def _build_unlabelled_risk(features: DataFrame) -> _RiskFunction:
    """Build a function mapping weights to the mean loss of labelling all documents clean, followed by its gradient.

    Identical rows are deduplicated and counted. They are collected to the driver if small enough, and
    otherwise aggregated per partition on every call; the result is the same.
    """
    distinct_df = materialize(
        features.groupBy("columns", "values").agg(*named(copies="count(*)"))
    )
    n_docs, size_bytes = distinct_df.selectExpr(
        "sum(copies)", "sum(24L + 12L * size(columns))"
    ).first()

    def batch_risk(
        design: _DesignMatrix, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        log_odds = design.log_odds(weights)
        sample_weights = counts / n_docs
        gradient = design.size * design.mean_gradient(
            sample_weights * sigmoid(log_odds), len(weights) - 1
        )
        return np.append((sample_weights * np.logaddexp(0, log_odds)).sum(), gradient)

    if size_bytes <= BROADCAST_BYTES:
        table = (
            distinct_df.selectExpr("*", "xxhash64(columns, values) AS digest")
            .toArrow()
            .sort_by("digest")
        )
        return partial(batch_risk, _DesignMatrix(table), table["copies"].to_numpy())
    partitioned_df = materialize(
        repartition_for_compute(distinct_df, "columns", "values")
    )

    def distributed_risk(weights: np.ndarray) -> np.ndarray:
        def sum_partition(batches):
            risks = (
                batch_risk(_DesignMatrix(batch), batch["copies"].to_numpy(), weights)
                for batch in batches
            )
            yield pa.record_batch({"sums": [sum(risks, np.zeros(len(weights) + 1))]})

        sums = partitioned_df.mapInArrow(sum_partition, "sums array<double>").toArrow()[
            "sums"
        ]
        return pc.list_flatten(sums).to_numpy().reshape(len(sums), -1).sum(axis=0)

    return distributed_risk


def _minimise_risk(
    toxic: _DesignMatrix, unlabelled_risk: _RiskFunction, n_terms: int, prior: float
) -> np.ndarray:
    """Minimize the non-negative risk with logistic loss. Term weights are constrained to be non-negative."""
    penalty = np.append(0.0, np.full(n_terms, _L2_PENALTY * prior / toxic.size))

    def gradient(weights: np.ndarray) -> np.ndarray:
        toxic_log_odds = toxic.log_odds(weights)
        risk_and_gradient = unlabelled_risk(weights)
        clean_risk = (
            risk_and_gradient[0] - prior * np.logaddexp(0, toxic_log_odds).mean()
        )
        clean_gradient = risk_and_gradient[1:] - prior * toxic.mean_gradient(
            sigmoid(toxic_log_odds), n_terms
        )
        if clean_risk < 0:
            # The true risk cannot be negative, so the model is overfitting. Reverse the gradient to correct it.
            return penalty * weights - clean_gradient
        return (
            penalty * weights
            + clean_gradient
            - prior * toxic.mean_gradient(sigmoid(-toxic_log_odds), n_terms)
        )

    initial_weights = np.append(np.log(prior / (1 - prior)), np.zeros(n_terms))
    return minimize_adam(
        gradient,
        initial_weights,
        steps=300,
        floor=np.append(-np.inf, np.zeros(n_terms)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of toxicity log-odds, with an intercept and one weight per term (a word or a ``stem*``)."""

    intercept: float
    term_weights: dict[str, float]


def _select_terms(
    toxic: DataFrame, corpus: DataFrame, prior: float, min_precision: float
) -> pa.Array:
    """Select the terms that are significantly over-represented in toxic text relative to the full corpus.

    Each must occur in at least two ``toxic`` examples, which bounds the vocabulary regardless of corpus size.
    """
    counts = (
        _count_document_frequencies(toxic)
        .selectExpr("term", "docs AS hits", "0L AS docs")
        .union(_count_document_frequencies(corpus).selectExpr("term", "0L", "docs"))
        .groupBy("term")
        .agg(*named(hits="sum(hits)", docs="sum(docs)"))
    )
    lift_per_hit = f"{literal(corpus.count() / toxic.count())} / greatest(docs, 1)"
    # Lower confidence bound on the term's lift in toxic text, with hits reduced by two standard errors.
    lift = f"pow(sqrt(hits) - 1, 2) * {lift_per_hit}"
    precision = f"{literal(prior)} * hits * {lift_per_hit}"
    selected = counts.filter("hits > 1 AND term != ''").filter(
        f"{lift} > {literal(1.5 - prior / 2)} AND {precision} >= {literal(min_precision)}"
    )
    return (
        selected.select("term")
        .toArrow()
        .sort_by("term")["term"]
        .combine_chunks()
        .cast(pa.string())
    )


def train_toxicity_model(
    confirmed: DataFrame,
    corpus: DataFrame,
    prior: float,
    max_examples: int = 50_000,
    min_precision: float = 0.6,
) -> ToxicityModel:
    """Train on ``confirmed`` toxic documents and an unlabelled ``corpus`` whose toxic fraction is ``prior``.

    Terms are selected by document frequency over the full ``corpus`` and need an estimated precision of at
    least ``min_precision``. Their weights are fitted on the full ``corpus`` and at most ``max_examples``
    confirmed documents, sampled by a hash of ``doc_id``, one per id. Every corpus row is used, regardless of id.

    Null text is treated as empty, long texts are not truncated, and extra columns are ignored. If either
    input is empty, the model predicts the prior for every text.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    toxic = materialize(
        sample_by_key(select_valid_utf8_texts(confirmed), "doc_id", max_examples)
    )
    if toxic.isEmpty() or corpus.isEmpty():
        return ToxicityModel(float(np.log(prior / (1 - prior))), {})
    terms = _select_terms(toxic, select_valid_utf8_texts(corpus), prior, min_precision)

    def featurize_batches(batches):
        for batch in rebatch_by_size(batches, "text"):
            yield _extract_features(batch["text"], terms).append_column(
                "doc_id", batch["doc_id"]
            )

    def featurize(docs: DataFrame) -> DataFrame:
        return docs.mapInArrow(
            featurize_batches, "columns array<int>, values array<double>, doc_id long"
        )

    toxic_matrix = _DesignMatrix(featurize(toxic).toArrow().sort_by("doc_id"))
    unlabelled_risk = _build_unlabelled_risk(featurize(select_valid_utf8_texts(corpus)))
    intercept, *weights = _minimise_risk(
        toxic_matrix, unlabelled_risk, len(terms), prior
    ).tolist()
    return ToxicityModel(
        intercept,
        {
            term: weight
            for term, weight in zip(terms.to_pylist(), weights)
            if weight > 0
        },
    )


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add ``column`` with the probability that the full ``text`` is toxic, without a shuffle.

    The score depends only on the text, so duplicates score the same. Null text is treated as empty and scored by
    the intercept. Other columns pass through, an existing ``column`` is replaced, and empty input gives empty output.
    """
    terms = pa.array(list(model.term_weights), pa.string())
    weights = np.array([model.intercept, *model.term_weights.values()])

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
        log_odds = [
            _DesignMatrix(_extract_features(batch["text"], terms)).log_odds(weights)
            for batch in batches
        ]
        return pa.array(sigmoid(np.concatenate([[], *log_odds])))

    return docs.withColumn(
        column, predict_proba(expr("make_valid_utf8(coalesce(text, ''))"))
    )
