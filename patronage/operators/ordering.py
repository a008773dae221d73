"""Skew-resistant ranking, running totals and top-N per group.

A plain window function sends a whole group to one task. Here the rows are range-partitioned into
slices of similar size instead, so a skewed group spans many partitions. Each slice is processed
independently and then offset by the totals of the preceding slices. The slices are checkpointed
because their sampled boundaries must not change between the two passes or after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from patronage.functions.sql import named
from patronage.plans.execution import materialize, get_parallelism

SortOrder = Sequence[Column | str]
_SLICE_KEY = ["_group", "_slice"]


def _range_partition(
    df: DataFrame, order_by: SortOrder, group_cols: Sequence[str]
) -> DataFrame:
    sort_keys = [*group_cols, *order_by]
    group_expr = f"struct({', '.join(group_cols)})" if group_cols else "0"
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.select(
            "*",
            *named(
                _group=group_expr,
                _slice="spark_partition_id()",
                _row="monotonically_increasing_id()",
            ),
        )
    )


def _preceding_slices_sum(column: str) -> str:
    """Return SQL that sums ``column`` over the group's preceding slices. Expects one row per group and slice."""
    return f"sum({column}) OVER (PARTITION BY _group ORDER BY _slice) - {column}"


def _group_total(column: str) -> str:
    return f"sum({column}) OVER (PARTITION BY _group)"


def with_rank(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add ``rank``, the 1-based row number within the group, and ``group_size``.

    End ``order_by`` with a unique column so that ties break deterministically and can be split across slices.
    The offsets table has fewer rows than slices plus groups and is broadcast by default. Set
    ``many_groups`` to use a shuffle join instead if the number of groups grows with the data.
    """
    partitioned_df = _range_partition(df, order_by, group_cols)
    slice_stats = partitioned_df.groupBy(*_SLICE_KEY).agg(
        *named(_rows="count(*)", _first="min(_row)")
    )
    offsets = slice_stats.select(
        *_SLICE_KEY,
        *named(
            _shift=f"{_preceding_slices_sum('_rows')} - _first + 1",
            group_size=_group_total("_rows"),
        ),
    )
    joined_df = partitioned_df.join(
        offsets if many_groups else broadcast(offsets), _SLICE_KEY
    )
    return joined_df.selectExpr(*df.columns, "_row + _shift AS rank", "group_size")


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group sum ``total_<column>`` for each value column.

    ``order_by`` must be unique within a group. See :func:`with_rank` for ``many_groups``.
    """
    partitioned_df = _range_partition(df, order_by, group_cols)
    slice_totals = partitioned_df.groupBy(*_SLICE_KEY).agg(
        *named(**{column: f"sum({column})" for column in value_cols})
    )
    offsets = slice_totals.selectExpr(
        *_SLICE_KEY,
        *(
            f"{_preceding_slices_sum(column)} AS _before_{column}"
            for column in value_cols
        ),
        *(f"{_group_total(column)} AS total_{column}" for column in value_cols),
    )
    running_window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = partitioned_df.withColumns(
        {
            f"_local_{column}": F.sum(column).over(running_window)
            for column in value_cols
        }
    )
    return local_sums.join(
        offsets if many_groups else broadcast(offsets), _SLICE_KEY
    ).selectExpr(
        *df.columns,
        *(
            f"_before_{column} + _local_{column} AS running_{column}"
            for column in value_cols
        ),
        *(f"total_{column}" for column in value_cols),
    )


def with_random_rank(df: DataFrame, key: str, stratum: str, seed: int) -> DataFrame:
    """Add ``rank`` and ``group_size`` using a seeded random order within each stratum.

    Strata must be few and non-null. Rows are ordered by a hash of the unique ``key``. Hashes are
    uniformly distributed, so their leading bits define the slices. This needs no sampling or
    checkpoint, but reads the input twice.
    """
    slice_bits = (4 * get_parallelism(df.sparkSession)).bit_length()
    hash_expr = f"xxhash64({seed}, {key})"
    bucketed_df = df.select(
        "*",
        *named(_group=stratum, _slice=f"shiftright({hash_expr}, {64 - slice_bits})"),
    )
    slice_counts = bucketed_df.groupBy(*_SLICE_KEY).agg(*named(_rows="count(*)"))
    offsets = slice_counts.select(
        *_SLICE_KEY,
        *named(_shift=_preceding_slices_sum("_rows"), group_size=_group_total("_rows")),
    )
    local_ranks = bucketed_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY _group, _slice ORDER BY {hash_expr}, {key}) AS _row",
    )
    return local_ranks.join(broadcast(offsets), _SLICE_KEY).selectExpr(
        *df.columns, "_row + _shift AS rank", "group_size"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL expression ``order_by``, ranked from 1.

    Spark also applies limits of up to 1,000 before the shuffle, so each map task emits at most
    ``limit`` rows for a skewed group.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row per group by the SQL expression ``order_by``."""
    return top_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def ordered_list(value: str, position: str) -> str:
    """Return a SQL aggregate that collects values in ascending ``position`` order. Use only on small groups."""
    return f"sort_array(collect_list(named_struct('position', {position}, 'value', {value}))).value"
