"""Corpus processing jobs, each run over its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from patronage.functions.sql import named
from patronage.llm.chat_template import format_conversations
from patronage.llm.corpus import read_corpus, with_ids
from patronage.llm.decontamination import find_contamination
from patronage.llm.exact_duplicates import find_exact_duplicates
from patronage.llm.html_extraction import (
    augment_with_layouts,
    sample_weakly_labelled_pages,
    train_content_model,
    with_main_text,
)
from patronage.llm.line_dedup import remove_repeated_lines
from patronage.llm.mixing import (
    sample_mix,
    measure_documents,
    replicate_documents,
    compute_source_targets,
    assign_cyclic_weights,
)
from patronage.llm.near_duplicates import find_near_duplicates
from patronage.llm.packing import pack_pieces
from patronage.llm.periodic_runs import most_repeated_run, with_periodic_runs
from patronage.llm.prefix_trie import build_prefix_trie, with_ending_checksums
from patronage.llm.quality import score_quality
from patronage.llm.reply_trees import build_linear_branches
from patronage.llm.tokens import tokenize_into_pieces
from patronage.llm.toxicity import (
    ToxicityModel,
    train_toxicity_model,
    with_toxicity_score,
)
from patronage.llm.url_rules import apply_url_rules
from patronage.plans.execution import materialize
from patronage.sources.tables import create_literal_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_TOKEN_ID = 2
# Hold out 20% of the documents; their labels are never used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# Explicit allow and block rules for sites and site sections.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Hostname keywords of gambling, pill, advertising and spam sites, blocked unless a site rule matches.
BLOCKED_HOST_WORDS = ("casino", "bets", "poker", "pills", "ads", "spam")


def load_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one binary ``label`` per ``doc_id`` outside the holdout set. Conflicting labels resolve to 1."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION} AND {name} IN (0, 1)"
    )
    return materialize(labels.groupBy("doc_id").agg(*named(label=f"max({name})")))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model with the ``docs`` labelled toxic as positives. Negative labels only estimate the class prior."""
    labels = load_training_labels(spark, data_dir, "toxic")
    (prior,) = labels.selectExpr("coalesce(avg(label), 0)").first()
    return train_toxicity_model(
        with_ids(docs, labels.filter("label = 1").select("doc_id")), docs, prior
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, data_dir, "documents"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_TOKEN_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose five-word shingles have Jaccard similarity >= 0.75."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to every conversation and include the spans of the assistant messages."""
    return format_conversations(
        build_linear_branches(read_corpus(spark, data_dir, "conversations"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a ``host_pattern`` of blocked keywords."""
    rules = [(pattern, action, 1) for pattern, action in SITE_RULES.items()]
    rules += [(f"*^{word}^*", "block", 0) for word in BLOCKED_HOST_WORDS]
    pages = read_corpus(spark, data_dir, "pages")
    return apply_url_rules(
        pages, create_literal_table(spark, ["pattern", "action", "priority"], rules)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(priority = 1, rule, NULL) AS rule",
        "verdict",
        "if(priority = 0, rule, NULL) AS host_pattern",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. Lacking a URL, use source as host, language as path."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = score_quality(
        docs, load_training_labels(spark, data_dir, "quality"), ["source", "lang"]
    )
    return scores.selectExpr(
        "doc_id",
        "score",
        "score >= 0.5 AS kept",
        "text_score",
        "priors[1] AS host_prior",
        "priors[2] AS path_prior",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic and flag whether it is in the holdout set."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity_score(
        docs, build_toxicity_model(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on marked-up articles in original and synthetic layouts."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    model = train_content_model(
        augment_with_layouts(sample_weakly_labelled_pages(pages))
    )
    return with_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and include a text checksum. The largest id in each group is kept."""
    docs = read_corpus(spark, data_dir, "documents")
    checksummed = docs.selectExpr(
        "doc_id", "text", "sha2(coalesce(text, ''), 256) AS text_sha256"
    )
    return find_exact_duplicates(checksummed, carry=["text_sha256"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the highest similarity and each item's matching passage."""
    docs = read_corpus(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    passages_expr = (
        "sort_array(collect_list(struct(item_id, similarity, first_word, n_words)))"
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        *named(best="max(similarity)", passages=passages_expr)
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *named(
                contaminated="best IS NOT NULL",
                similarity="coalesce(best, 0)",
                passages="coalesce(passages, array())",
            ),
        )
    )


def _build_source_mix(docs: DataFrame) -> DataFrame:
    doc_sizes = measure_documents(docs)
    return sample_mix(
        doc_sizes,
        compute_source_targets(
            doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a mix the same size as the corpus, capped at three copies."""
    mix = _build_source_mix(read_corpus(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by :func:`source_mix`, with one row per copy."""
    docs = read_corpus(spark, data_dir, "documents")
    return replicate_documents(docs, _build_source_mix(docs))


def prefix_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the nodes of the conversation prefix trie, each keyed by its smallest ``conv_id`` and its depth."""
    return with_ending_checksums(build_prefix_trie(turns, conv_ids)).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation prefix with its conversation count and the bytes that sharing it would save."""
    return prefix_report(read_corpus(spark, data_dir, "conversations"))


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and checksums of its runs and collapsed text."""
    with_runs = with_periodic_runs(docs.select("doc_id", "text")).select(
        "*", *named(best=most_repeated_run("runs"))
    )
    runs_csv = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    normalized_text = (
        r"trim(regexp_replace(coalesce(collapsed, ''), '\\s{2,}|[\\x09-\\x0D]', ' '))"
    )
    return with_runs.select(
        "doc_id",
        *named(n_runs="bigint(size(runs))"),
        "best.*",
        *named(
            exponent_milli="1000 * best.length div best.period",
            runs_sha256=f"sha2({runs_csv}, 256)",
            collapsed_sha256=f"sha2({normalized_text}, 256)",
        ),
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs (24+ words, 3+ repetitions) and its text with those runs collapsed."""
    with_runs = with_periodic_runs(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return with_runs.selectExpr("doc_id", "collapsed AS text", "runs")


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_texts,
        quality_scores,
        toxicity_scores,
        exact_duplicate_groups,
        deduplicated_lines,
        near_duplicate_groups,
        benchmark_contamination,
        collapsed_runs,
        source_mix,
        mixed_corpus,
        formatted_conversations,
        conversation_prefixes,
        packed_sequences,
    )
}
