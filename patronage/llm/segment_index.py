"""Blocking keys that group all lines within a small edit distance of each other (Pass-Join; Li et al., 2011).

Each line is indexed by ``max_edits + 1`` segments, so any line within that distance contains one of them
unchanged at nearly the same position. Every line probes the indexes of the lengths it could match, using the
substrings at those positions. Two similar lines remain similar once their common segment is removed,
so a hot key is split by recursively indexing the remaining text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from patronage.functions.sql import array_of, named
from patronage.llm.edit_distance import let, common_affix_length
from patronage.operators.skew import broadcast_if_small
from patronage.plans.execution import materialize

# The first split separates templates with a common prefix; later splits separate their field values.
_SPLITS = 3


@dataclass(frozen=True)
class SegmentIndex:
    """Generates blocking keys for rows with the text to index in ``rest`` and the parent key in ``parent``."""

    max_edits: int
    crowd: int

    def _width(self, length: str) -> str:
        """Return SQL for the segment width, bucketed so most texts probe one index instead of one per length."""
        base_width = f"int(({length}) div {self.max_edits + 1})"
        return f"if({base_width} < 16, {base_width}, {base_width} & -8)"

    def _measured(self, df: DataFrame) -> DataFrame:
        widths = array_of(
            self._width(f"size + {delta}")
            for delta in range(-self.max_edits, self.max_edits + 1)
        )
        sized_df = df.selectExpr("*", "length(rest) AS size")
        return sized_df.select(
            "*", *named(width=self._width("size"), widths=f"array_distinct({widths})")
        )

    def _start(self, width: str, segment: int, shift: int) -> str:
        """Return SQL for a segment's start position, anchored to the nearer end and moved inward by ``shift``."""
        if 2 * segment <= self.max_edits:
            return f"({segment} * {width} + {shift} + 1)"
        return f"(size + 1 - ({self.max_edits - segment + 1} * {width} + {shift}))"

    def _key(self, width: str, segment: int, shift: int) -> str:
        return f"xxhash64(parent, {width}, {segment}, substr(rest, {self._start(width, segment, shift)}, {width}))"

    @property
    def _probes(self) -> list[tuple[int, int]]:
        """The ``(segment, shift)`` pairs to probe.

        At least one segment is unchanged and has no more edits on either side than there are segments on
        that side. Only those edits can shift it.
        """
        limits = [
            min(segment, self.max_edits - segment)
            for segment in range(self.max_edits + 1)
        ]
        return [
            (segment, shift)
            for segment, limit in enumerate(limits)
            for shift in range(-limit, limit + 1)
        ]

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add a ``keys`` column: the row's ``max_edits + 1`` index keys, followed by its remaining probe keys."""
        index_keys = array_of(
            self._key("width", segment, 0) for segment in range(self.max_edits + 1)
        )
        probe_keys = f"flatten(transform(widths, w -> {array_of(self._key('w', *probe) for probe in self._probes)}))"
        return self._measured(df).selectExpr(
            *df.columns, f"array_union({index_keys}, {probe_keys}) AS keys"
        )

    def entries(self, df: DataFrame) -> DataFrame:
        """Explode to one row per ``key``, removing its substring from ``rest``; only index keys stay ``indexed``."""
        entries = []
        for segment, shift in self._probes:
            start = self._start("w", segment, shift)
            key = self._key("w", segment, shift)
            rest = f"concat(left(rest, {start} - 1), substr(rest, {start} + w))"
            entries.append(
                f"struct({key} AS key, indexed AND w = width AND {shift} = 0 AS indexed, {rest} AS rest)"
            )
        exploded_df = self._measured(df).selectExpr("*", "explode_outer(widths) AS w")
        return exploded_df.selectExpr(
            *df.drop("parent", "indexed", "rest").columns,
            f"inline({array_of(entries)})",
        )

    def _by_alphabet(self, entries: DataFrame) -> DataFrame:
        """Split keys by character class, for texts whose differences are not confined to one field.

        The alphabet is partitioned into classes. An edit affects at most two of them, so similar texts have
        the same character subsequence for at least one class.
        """
        classes = 2 * self.max_edits + 1
        subkeys = array_of(
            f"xxhash64(key, {n}, filter(codes, code -> code % {classes} = {n}))"
            for n in range(classes)
        )
        keys = let(
            "codes",
            "transform(regexp_extract_all(rest, '(?s).', 0), letter -> ascii(letter))",
            subkeys,
        )
        return entries.selectExpr("* EXCEPT (key)", f"explode({keys}) AS key")

    def split_crowds(self, entries: DataFrame) -> DataFrame:
        """Split hot keys (more than ``crowd`` entries) into subkeys without losing any matching pair."""
        completed = []
        for depth in range(_SPLITS + 1):
            counts = entries.groupBy("key").agg(
                *named(holders="count(*)", indexed="any(indexed)")
            )
            hot_keys = materialize(
                counts.filter(f"indexed AND holders > {self.crowd}").select("key")
            )
            if hot_keys.isEmpty():
                break
            hot_keys = broadcast_if_small(hot_keys)
            completed.append(entries.join(hot_keys, "key", "left_anti"))
            hot_df = materialize(entries.join(hot_keys, "key", "left_semi"))
            entries = (
                self.entries(_strip_common_affixes(hot_df))
                if depth < _SPLITS
                else self._by_alphabet(hot_df)
            )
        return reduce(DataFrame.unionByName, completed, entries).drop("rest")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all texts of a key; comparing the min and max is enough to find them."""
    bounds = named(
        first="min(rest)",
        last="max(rest)",
        first_back="min(reverse(rest))",
        last_back="max(reverse(rest))",
        shortest="min(length(rest))",
    )
    key_stats = entries.groupBy("key").agg(*bounds)
    key_stats = key_stats.select(
        "*", *named(head=common_affix_length("left", "first", "last", "shortest"))
    )
    suffix_length = named(
        tail=common_affix_length("left", "first_back", "last_back", "shortest - head")
    )
    affix_lengths = broadcast_if_small(
        materialize(key_stats.select("key", "head", *suffix_length))
    )
    stripped = "substr(rest, head + 1, length(rest) - head - tail) AS rest"
    return entries.join(affix_lengths, "key").selectExpr(
        "* EXCEPT (key, rest, head, tail)", "key AS parent", stripped
    )
