"""Test positive-unlabelled toxicity training and hierarchical shrinkage of quality scores by site."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from patronage.llm import toxicity
from patronage.llm.corpus import sample_by_key
from patronage.llm.descent import minimize_adam
from patronage.llm.quality import score_quality, site_levels, text_statistics
from patronage.llm.toxicity import (
    ToxicityModel,
    train_toxicity_model,
    with_toxicity_score,
)
from tests.llm.support import documents, prose, collect_sorted_rows, words

VOCABULARY = words(300, "vocabulary")


def make_synthetic_text(seed, insult):
    """Generate random vocabulary words, appending three inflections of the made-up ``insult`` if one is given."""
    rng = random.Random(seed)
    inflections = [insult + rng.choice("aeiou") for _ in range(3 if insult else 0)]
    return " ".join(rng.choices(VOCABULARY, k=rng.randint(10, 150)) + inflections)


def test_toxicity_model_learns_from_few_positives_and_generalises_to_new_inflections(
    spark,
):
    corpus = documents(
        spark,
        [(n, make_synthetic_text(n, "zorgl" * (n % 5 == 0))) for n in range(1500)]
        + [(None, None)],
    )
    model = train_toxicity_model(
        corpus.where("doc_id % 20 = 0"), corpus, prior=0.2, max_examples=1000
    )
    unseen_rows = [
        (n, make_synthetic_text(n, "Zorglish" * (n % 2))) for n in range(2000, 2200)
    ]
    edge_case_rows = [
        (0, None),
        (0, ""),
        (0, " ".join(VOCABULARY * 500)),
        (1, " ".join(VOCABULARY * 100 + ["zorgla!"] * 900)),
    ]
    scored_pdf = with_toxicity_score(
        documents(
            spark, unseen_rows + edge_case_rows * 2, clashing=["score", "values"]
        ),
        model,
    ).toPandas()
    assert (
        list(scored_pdf.columns) == ["doc_id", "text", "score", "values"]
        and scored_pdf.score.between(0, 1).all()
    )
    assert ((scored_pdf.score >= 0.5) == (scored_pdf.doc_id % 2 == 1)).all()


def test_max_examples_does_not_limit_unlabelled_corpus(spark):
    corpus = documents(
        spark, [(n, make_synthetic_text(n, "zorgl" * (n % 5 == 0))) for n in range(600)]
    )
    low_limit_model, high_limit_model = (
        train_toxicity_model(corpus.where("doc_id % 20 = 0"), corpus, 0.2, limit)
        for limit in (30, 600)
    )
    assert low_limit_model.term_weights and low_limit_model == high_limit_model


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**26])
def test_unlabelled_risk_is_mean_over_all_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(toxicity, "BROADCAST_BYTES", broadcast_bytes)
    dense = np.random.default_rng(0).integers(0, 3, (200, 3)) / 2
    weights = np.array([-1.0, 0.5, 0.0, 2.0])
    rows = [
        (np.flatnonzero(row).tolist(), row[row > 0].tolist(), n)
        for n, row in enumerate(dense)
    ]
    features_df = spark.createDataFrame(
        rows + rows[:50], "columns array<int>, values array<double>, doc_id long"
    )
    design = np.column_stack([np.ones(250), np.vstack([dense, dense[:50]])])
    expected = [
        np.log1p(np.exp(design @ weights)).mean(),
        *(1 / (1 + np.exp(-design @ weights)) @ design / 250),
    ]
    assert list(toxicity._build_unlabelled_risk(features_df)(weights)) == pytest.approx(
        expected
    )


def terms_of(text):
    stems = (
        f"{word[:length]}*"
        for word in text.split()
        for length in range(4, 8)
        if length <= len(word)
    )
    return Counter([*text.split(), *stems])


@pytest.mark.parametrize("prior, goes_negative", [(0.15, False), (0.4, True)])
def test_training_matches_dense_non_negative_pu_reference(spark, prior, goes_negative):
    texts = [make_synthetic_text(n, "zorgl" * (n % 5 == 0)) for n in range(300)]
    term_counts = list(map(terms_of, texts))
    is_positive = np.arange(300) % 10 == 0
    doc_freq, positive_doc_freq = (
        Counter(term for row in rows for term in row)
        for rows in (term_counts, term_counts[::10])
    )
    terms = sorted(
        term
        for term, num_positive in positive_doc_freq.items()
        if 10 * (num_positive**0.5 - 1) ** 2 / doc_freq[term] > 1.5 - prior / 2
        and 10 * prior * num_positive / doc_freq[term] >= 0.61
    )
    length_norms = [1 + len(text.split()) / 200 for text in texts]
    design = np.array(
        [
            [1, *(row[term] / norm for term in terms)]
            for row, norm in zip(term_counts, length_norms)
        ]
    )
    ridge = np.array([0] + [0.02 * prior / 30] * len(terms))
    negative_class_risks = []

    def compute_gradient(weights):
        probs = 1 / (1 + np.exp(-design @ weights))
        sample_weights = 1 / 300 - prior * is_positive / 30
        negative_class_risks.append(sample_weights @ np.logaddexp(0, design @ weights))
        negative_grad = sample_weights * probs @ design
        positive_grad = prior * is_positive / 30 * (probs - 1) @ design
        return ridge * weights + (
            -negative_grad
            if negative_class_risks[-1] < 0
            else negative_grad + positive_grad
        )

    zeros = [0.0] * len(terms)
    expected = minimize_adam(
        compute_gradient,
        np.array([np.log(prior / (1 - prior)), *zeros]),
        300,
        np.array([-np.inf, *zeros]),
    )
    corpus = documents(spark, enumerate(texts))
    model = train_toxicity_model(
        corpus.where("doc_id % 10 = 0"), corpus, prior, min_precision=0.61
    )
    assert (min(negative_class_risks) < 0) == goes_negative and set(
        model.term_weights
    ) <= set(terms)
    assert [
        model.intercept,
        *(model.term_weights.get(term, 0) for term in terms),
    ] == pytest.approx(expected, abs=1e-3)


def test_rare_term_is_selected_despite_many_more_frequent_terms(spark):
    # Six long texts share over 300,000 terms; only five texts contain the made-up insult.
    rows = [(n, prose(110_000, "common")) for n in range(6)] + [
        (n, f"{prose(9, n)} qq") for n in range(6, 11)
    ]
    corpus = documents(spark, rows + [(n, prose(9, n)) for n in range(11, 110)])
    assert (
        "qq"
        in toxicity._select_terms(
            corpus.where("doc_id < 11"), corpus, 0.1, 0.6
        ).to_pylist()
    )


def test_toxicity_score_matches_hand_computed_value(spark):
    model = ToxicityModel(-3.0, {"zorg*": 2.0, "zorgla": 1.0})
    ((score,),) = collect_sorted_rows(
        with_toxicity_score(
            documents(spark, [(1, "Zorgla, zorgs zor " + "a " * 197)]), model
        ),
        "score",
    )
    assert score == pytest.approx(1 / (1 + np.exp(3 - (2 * 2 + 1) / 2)))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_toxicity_model_falls_back_to_prior_without_terms(spark, rows):
    docs = documents(spark, rows)
    model = train_toxicity_model(docs, docs, prior=0.1)
    assert model.term_weights == {} and model.intercept == pytest.approx(
        np.log(1 / 9), abs=0.05
    )
    assert len(with_toxicity_score(docs, model).collect()) == len(rows)


def test_sample_by_key_is_bounded_and_independent_of_partitioning(spark):
    dfs = (
        spark.range(3000, numPartitions=num_partitions).selectExpr(
            "if(id % 3 = 0, 0, id) AS id"
        )
        for num_partitions in (1, 5)
    )
    first, second = (collect_sorted_rows(sample_by_key(df, "id", 50)) for df in dfs)
    assert first == second and len(set(first)) == len(first) == 50


def score_identical_texts(spark, positive_rate_fn):
    """Return the quality scores of four unlabelled pages in a corpus where every page has the same text.

    The labelled data has 20 sites with two sections of 30 pages each, plus a sparse site with one negative page.
    """
    rng = random.Random(0)
    site_sections = [
        (site, section) for site in range(20) for section in "ab" for _ in range(30)
    ]
    sampled_labels = [
        int(rng.random() < positive_rate_fn(*site_section))
        for site_section in site_sections
    ]
    labels = pd.DataFrame({"doc_id": range(1201), "label": [*sampled_labels, 0]})
    site_sections += [("sparse", "a"), (0, "a"), (1, "a"), (1, "b"), ("sparse", "a")]
    urls = [f"https://{site}.test/{section}/page" for site, section in site_sections]
    docs = spark.createDataFrame(
        pd.DataFrame({"doc_id": range(len(urls)), "url": urls, "text": prose(50, 0)})
    )
    scored_df = score_quality(docs, spark.createDataFrame(labels), site_levels("url"))
    return [
        row.score
        for row in scored_df.where("doc_id > 1200").orderBy("doc_id").collect()
    ]


def test_quality_reflects_site_and_section_and_shrinks_sparse_sites(spark):
    rates = {(0, "a"): 0.05, (0, "b"): 0.05, (1, "a"): 0.97, (1, "b"): 0.65}
    low, high, medium, sparse = score_identical_texts(
        spark, lambda site, section: rates[site % 2, section]
    )
    assert low < 0.15 < sparse < 0.43 < medium < 0.85 < high


def test_quality_shrinks_to_global_mean_when_sites_differ_only_by_noise(spark):
    assert score_identical_texts(spark, lambda *_: 0.6) == pytest.approx(
        [0.6] * 4, abs=0.06
    )


def estimate_prior_strength(sibling_groups):
    """Estimate beta-binomial prior strength from Pearson's chi-squared statistic over sibling sums and counts."""
    excess_chi2 = denominator = 0
    for group in sibling_groups:
        successes, trials = group["sum"], group["count"]
        rate = successes.sum() / trials.sum()
        excess_chi2 += (
            (successes - trials * rate) ** 2 / (trials * rate * (1 - rate))
        ).sum() - (len(trials) - 1)
        denominator += (
            trials.sum() - (trials**2).sum() / trials.sum() - (len(trials) - 1)
        )
    return denominator / excess_chi2 - 1


def test_quality_matches_pandas_reference_including_edge_cases(spark):
    # The all-caps texts are synthetic test data.
    rng, rows, labels = random.Random(0), [], {}
    for n in range(600):
        host, path = n % 10, rng.choice("abc")
        is_good = rng.random() < 0.2 + host / 20 + 0.3 * (path == "a")
        text = prose(rng.randint(5, 80), n)
        rows.append(
            (
                n,
                text if is_good == (rng.random() < 0.9) else text.upper(),
                str(host),
                path,
            )
        )
        labels |= {n: int(is_good)} if n % 3 else {}
    rows += [
        (1, None, None, "a"),
        (2, "", "1", None),
        rows[4],
        (None, prose(20_000, 0), "2", "b"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, host string, place string"
    ).coalesce(2)
    scored_df = score_quality(
        docs,
        spark.createDataFrame(labels.items(), "doc_id long, label int"),
        ["host", "place"],
    )

    pdf = pd.DataFrame([row[2:] for row in rows], columns=["host", "path"]).fillna(
        "none"
    )
    label = np.array([labels.get(row[0], np.nan) for row in rows])
    design = np.array(
        [[1, *stats] for (stats,) in docs.select(text_statistics("text")).collect()]
    )
    train_design = design[~np.isnan(label)]
    ridge = np.diag([0.0] + [1.0] * 13)
    weights = np.zeros(14)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-train_design @ weights))
        gradient = train_design.T @ (label[~np.isnan(label)] - probs) - ridge @ weights
        weights += np.linalg.solve(
            train_design.T * (probs * (1 - probs)) @ train_design + ridge, gradient
        )
    pdf["evidence"] = np.where(
        np.isnan(label), 1 / (1 + np.exp(-design @ weights)), label
    )
    by_host = pdf.groupby("host").evidence
    by_path = pdf.groupby(["host", "path"]).evidence
    host_strength = estimate_prior_strength([by_host.agg(["sum", "count"])])
    path_strength = estimate_prior_strength(
        group for _, group in by_path.agg(["sum", "count"]).groupby("host")
    )
    global_rate = (pdf.evidence.sum() + 1) / (len(pdf) + 2)
    sibling_doc_count = by_host.transform("count") - by_path.transform("count")
    host_rate = (
        host_strength * global_rate
        + by_host.transform("sum")
        - by_path.transform("sum")
    ) / (host_strength + sibling_doc_count)
    path_rate = (
        path_strength * host_rate + by_path.transform("sum") - pdf.evidence
    ) / (path_strength + by_path.transform("count") - 1)
    base_rate = np.nanmean(label)
    odds = (
        np.exp(design @ weights)
        * (1 - base_rate)
        / base_rate
        * path_rate
        / (1 - path_rate)
    )
    assert 1 < host_strength < 100 and 1 < path_strength < 100
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(
        sorted(odds / (1 + odds)), abs=1e-5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (1, None), (None, ""), (2, prose(100_000, 0))]]
)
def test_quality_is_neutral_for_edge_case_rows_with_null_labels(spark, rows):
    docs = documents(spark, rows, clashing=["label", "place", "size"]).selectExpr(
        "*", "string(NULL) AS host"
    )
    scored_df = score_quality(
        docs,
        spark.range(3).selectExpr("id AS doc_id", "int(NULL) AS label"),
        ["host", "place"],
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.5] * len(rows)
    )
