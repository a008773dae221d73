"""Extract the main text of web pages with a graphical model over their DOM trees.

Parent and child nodes tend to share a label, so a short line inside an article is kept and a long paragraph
inside a comment is dropped. :mod:`~patronage.llm.tree_model` computes the content probability of each text run.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from patronage.functions.sql import array_of, named
from patronage.llm.arrays import rebatch_by_size, sizes_to_offsets
from patronage.llm.corpus import sample_by_key
from patronage.llm.dom import Node, parse
from patronage.llm.layouts import generate_page
from patronage.llm.page_features import FEATURE_PRIORS, features, classify_by_markup
from patronage.llm.tree_model import EDGE_PRIORS, Forest, fit_weights
from patronage.plans.execution import materialize

BLOCK_SEPARATOR = "\n\n"
_MIN_PAGES_PER_SHARD = 128
_HTML = "make_valid_utf8(coalesce(html, ''))"


@dataclass(frozen=True)
class ContentModel:
    """One weight per node feature, followed by the edge weights. Defaults to the priors."""

    weights: tuple[float, ...] = (
        *FEATURE_PRIORS.values(),
        *EDGE_PRIORS.ravel().tolist(),
    )


def _batch_pages_as_trees(pages: Iterable[list[Node]]) -> Forest:
    """Combine parsed pages into a single :class:`Forest` for batch processing."""
    topology, feature_rows = [], []
    for nodes in pages:
        topology += [
            (len(feature_rows) + node.parent, node.depth, not node.tag)
            for node in nodes
        ]
        feature_rows += features(nodes)
    return Forest(*np.array(topology).T, np.array(feature_rows, dtype=float))


def _join_text_runs(nodes: list[Node], chosen: Iterable[bool]) -> str:
    """Join the selected text runs, merging runs of the same block that were split by an inline element."""

    def merge_runs(runs: list[Node]) -> str:
        return (
            runs[0].text
            if len(runs) == 1
            else " ".join("".join(run.spaced for run in runs).split())
        )

    blocks = groupby(
        (node for node in compress(nodes, chosen) if node.text), attrgetter("block")
    )
    return BLOCK_SEPARATOR.join(merge_runs(list(runs)) for _, runs in blocks)


def _split_blocks(main_text: str) -> list[str]:
    return [
        " ".join(block.split())
        for block in main_text.split(BLOCK_SEPARATOR)
        if block.strip()
    ]


def _label_nodes(nodes: list[Node], main_text: str) -> list[bool]:
    """Label a node as content if most of its text is in runs that match all or part of a block of ``main_text``."""
    blocks = set(_split_blocks(main_text))
    runs_per_block = Counter(node.block for node in nodes if node.text)
    content_chars = [
        len(node.text)
        * (node.text in (main_text if runs_per_block[node.block] > 1 else blocks))
        for node in nodes
    ]
    for index in range(len(nodes) - 1, 0, -1):
        content_chars[nodes[index].parent] += content_chars[index]
    return [2 * chars > node.chars for node, chars in zip(nodes, content_chars)]


def sample_weakly_labelled_pages(pages: DataFrame, max_pages: int = 2048) -> DataFrame:
    """Sample up to ``max_pages`` by id, and return ``html`` and main ``text`` where the markup identifies an article."""

    def label_batches(batches):
        for batch in rebatch_by_size(batches, "html"):
            main_texts = []
            for nodes in map(parse, batch["html"].to_pylist()):
                main_texts.append(
                    _join_text_runs(
                        nodes,
                        (
                            in_article and not in_boilerplate
                            for in_article, in_boilerplate in zip(
                                *classify_by_markup(nodes)
                            )
                        ),
                    )
                )
            yield pa.record_batch({"html": batch["html"], "text": main_texts})

    sampled = sample_by_key(
        pages.select("page_id", *named(html=_HTML)), "page_id", max_pages
    )
    return sampled.mapInArrow(label_batches, "html string, text string").filter(
        "text != ''"
    )


def augment_with_layouts(labelled: DataFrame, layouts: int = 1) -> DataFrame:
    """Return the labelled ``html`` and ``text`` rows, plus ``layouts`` randomly generated pages per text.

    Synthetic pages provide ground truth even with misleading or missing element names, which labels derived from
    markup cannot. Layouts are deterministic for a given text, and null or blank texts are not augmented.
    """

    def generate_synthetic_pages(batches):
        for batch in rebatch_by_size(batches, "text"):
            texts = [text for text in batch["text"].to_pylist() if text.strip()]
            for layout_index in range(layouts if texts else 0):
                pages = [
                    generate_page(
                        _split_blocks(text), zlib.crc32(text.encode(), layout_index)
                    )
                    for text in texts
                ]
                yield pa.record_batch({"html": pages, "text": texts})

    originals = materialize(labelled.select("html", "text"))
    texts = originals.selectExpr("make_valid_utf8(coalesce(text, '')) AS text")
    return originals.union(
        texts.mapInArrow(generate_synthetic_pages, "html string, text string")
    )


def train_content_model(
    labelled: DataFrame, shards: int = 16, firmness: float = 2e-5
) -> ContentModel:
    """Train a model on pages with ``html`` and main ``text``, skipping rows with null text.

    Pages are hash-partitioned into at most ``shards`` shards, using fewer if needed to average over a hundred pages
    each. Each shard is fitted in its own task and the weights are averaged. ``firmness`` is the strength of the
    regularization towards the priors.
    """
    prior = np.array(ContentModel().weights)

    def fit_shard(shard: pa.Table) -> pa.Table:
        pages = list(map(parse, shard["html"].to_pylist()))
        labels = np.concatenate(
            [_label_nodes(*page) for page in zip(pages, shard["text"].to_pylist())]
        )
        weights = fit_weights(
            _batch_pages_as_trees(pages), labels.astype(float), prior, firmness
        )
        return pa.table({"pages": [len(pages)], "weights": [weights]})

    deduplicated = materialize(
        labelled.filter("text IS NOT NULL")
        .select("text", *named(html=_HTML))
        .distinct()
    )
    shards = max(min(shards, deduplicated.count() // _MIN_PAGES_PER_SHARD), 1)
    sharded = deduplicated.selectExpr(
        "*", f"pmod(hash(html), {shards}) AS shard"
    ).repartitionById(shards, "shard")
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "pages long, weights array<double>"
    )
    mean_weights = array_of(
        f"round(sum(pages * weights[{i}]) / sum(pages), 6)" for i in range(len(prior))
    )
    n_pages, weights = shard_weights.selectExpr("sum(pages)", mean_weights).first()
    return ContentModel(tuple(weights)) if n_pages else ContentModel()


def with_main_text(
    pages: DataFrame, model: ContentModel, column: str = "text"
) -> DataFrame:
    """Add ``column`` with the text runs of the full ``html`` whose content probability exceeds 0.5.

    Blocks are separated by blank lines. Null, empty and textless pages yield an empty string, and malformed markup
    is parsed on a best-effort basis. Rows are processed independently, without a shuffle. Other columns pass
    through, an existing ``column`` is replaced, and empty input returns no rows.
    """
    weights = np.array(model.weights)

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        main_texts = []
        for batch in rebatch_by_size([pa.record_batch({"html": html})], "html"):
            parsed = list(map(parse, batch["html"].to_pylist()))
            content_probs, _ = _batch_pages_as_trees(parsed).marginals(weights)
            page_masks = np.split(
                content_probs > 0.5, sizes_to_offsets(list(map(len, parsed)))[1:-1]
            )
            main_texts.append(
                pa.array(map(_join_text_runs, parsed, page_masks), pa.string())
            )
        return pa.concat_arrays(main_texts)

    return pages.withColumn(column, extract(expr(_HTML)))
