"""Skew-safe window functions over groups of any size.

A standard window sorts each group in one task, which fails when a bot or a stuck client produces a
third of all rows. `with_window_measures` splits groups into range buckets (pieces) at sampled rows, so
larger groups get more buckets however their sort keys are distributed. The window runs within each
bucket, and one summary row per bucket carries state across bucket boundaries. Results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlayers.scratch import stage
from eventlayers.session import get_shuffle_partitions

# Caps the size of both broadcasts: at most this many split points, and twice as many summary rows.
MAX_SPLIT_POINTS = 65_535

_SPLIT_POINTS_PER_SHUFFLE_PARTITION = 16

_POSITION = "_position"
_PIECE = "_piece"
_CUTS = "_cuts"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so it can be computed per range bucket and combined across buckets."""

    within_piece: Callable[[WindowSpec], Column]
    piece_summary: Column
    across_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


_COMBINERS = {F.sum: _null_safe_add, F.max: greatest, F.min: least}

# One of `sum`, `max` and `min` from `pyspark.sql.functions`.
Aggregate = Callable[[Column | str], Column]


def _cumulative_agg(
    aggregate: Aggregate,
    value: Column | str,
    direction: Callable[[str], Column],
    frame_end: int,
) -> WindowMeasure:
    def build_frame(window: WindowSpec, order_by: str, end: int) -> WindowSpec:
        return window.orderBy(direction(order_by)).rowsBetween(
            Window.unboundedPreceding, end
        )

    return WindowMeasure(
        within_piece=lambda bucket_window: aggregate(value).over(
            build_frame(bucket_window, _POSITION, frame_end)
        ),
        piece_summary=aggregate(value),
        across_pieces=lambda summary, group_window: aggregate(summary).over(
            build_frame(group_window, _PIECE, -1)
        ),
        combine=_COMBINERS[aggregate],
    )


def running_agg(aggregate: Aggregate, value: Column | str) -> WindowMeasure:
    """Aggregate over the current row and all preceding rows in its group."""
    return _cumulative_agg(aggregate, value, asc, Window.currentRow)


def preceding_agg(aggregate: Aggregate, value: Column | str) -> WindowMeasure:
    """Aggregate over the preceding rows in the group; null for the first row."""
    return _cumulative_agg(aggregate, value, asc, -1)


def following_agg(aggregate: Aggregate, value: Column | str) -> WindowMeasure:
    """Aggregate over the following rows in the group; null for the last row."""
    return _cumulative_agg(aggregate, value, desc, -1)


def group_agg(aggregate: Aggregate, value: Column | str) -> WindowMeasure:
    """Aggregate over all rows in the group."""
    return WindowMeasure(
        within_piece=aggregate(value).over,
        piece_summary=aggregate(value),
        across_pieces=lambda summary, group_window: aggregate(summary).over(
            group_window
        ),
        combine=lambda own, carried: coalesce(carried, own),
    )


def row_number() -> WindowMeasure:
    return running_agg(F.sum, lit(1))


def lead_row(*columns: Column | str) -> WindowMeasure:
    """Return a struct of `columns` from the next row in the group; null for the last row."""
    row = struct(*columns)
    return WindowMeasure(
        within_piece=lambda bucket_window: lead(row).over(
            bucket_window.orderBy(_POSITION)
        ),
        piece_summary=min_by(row, _POSITION),
        across_pieces=lambda summary, group_window: lead(summary).over(
            group_window.orderBy(_PIECE)
        ),
        combine=coalesce,
    )


def _assign_range_buckets(rows: DataFrame, group_key: Column) -> DataFrame:
    """Assign each row a bucket index: the number of its group's split points at or before the row."""
    max_splits = min(
        MAX_SPLIT_POINTS,
        _SPLIT_POINTS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows.sparkSession)
        - 1,
    )
    # Hash-based sampling is deterministic across task retries.
    sample_hash = xxhash64(group_key, _POSITION)
    split_points = (
        rows.filter(pmod(sample_hash, lit(rows.count() // max_splits + 2)) == 0)
        .select(
            sample_hash.alias("draw"),
            xxhash64(group_key).alias("_group_hash"),
            _POSITION,
        )
        .orderBy("draw", "_group_hash", _POSITION)
        .limit(max_splits)
        .groupBy("_group_hash")
        .agg(sort_array(collect_list(_POSITION)).alias(_CUTS))
    )
    bucketed = rows.join(
        broadcast(split_points), xxhash64(group_key) == col("_group_hash"), "left"
    )
    bucketed = bucketed.withColumn(_PIECE, lit(0))
    # Unroll the binary search so that it stays within whole-stage codegen.
    for bit in reversed(range(max_splits.bit_length())):
        candidate_index = f"{_PIECE} + {1 << bit}"
        is_at_or_after_split = (
            f"try_element_at({_CUTS}, {candidate_index}) <= {_POSITION}"
        )
        bucketed = bucketed.withColumn(
            _PIECE, expr(f"if({is_at_or_after_split}, {candidate_index}, {_PIECE})")
        )
    # The generator is an optimizer barrier. Without it, the join key is inlined through every projection, tripling per step.
    return bucketed.withColumn(_PIECE, explode(array(_PIECE)))


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `measures` to `rows`, partitioned by `keys` (empty for a global window) and ascending by `order_by`.

    Nulls form their own group and sort first. Rows that tie on `order_by` cannot be split across buckets, so
    collapse duplicates beforehand. The input is computed once and staged because it is read several times.
    """
    if not keys:
        return with_window_measures(
            rows.withColumn("_all", lit(True)), ["_all"], order_by, **measures
        ).drop("_all")

    group_key = struct(*keys)
    bucketed = _assign_range_buckets(
        stage(rows).withColumn(_POSITION, struct(*order_by)), group_key
    )
    summaries = (
        bucketed.filter(col(_CUTS).isNotNull())
        .groupBy(group_key.alias("_group"), _PIECE)
        .agg(*(measure.piece_summary.alias(name) for name, measure in measures.items()))
    )
    group_window = Window.partitionBy("_group")
    carry_exprs = [
        measure.across_pieces(col(name), group_window).alias(name)
        for name, measure in measures.items()
    ]
    summaries = summaries.select(
        "_group",
        col(_PIECE).alias("_summarised"),
        struct(*carry_exprs).alias("_carried"),
    )

    bucket_window = Window.partitionBy(*keys, _PIECE)
    bucket_exprs = [
        measure.within_piece(bucket_window).alias(name)
        for name, measure in measures.items()
    ]
    combined_exprs = [
        measure.combine(col(name), col("_carried")[name]).alias(name)
        for name, measure in measures.items()
    ]
    is_same_bucket = (group_key == col("_group")) & (col(_PIECE) == col("_summarised"))
    return (
        bucketed.select(*rows.columns, _PIECE, *bucket_exprs)
        .join(broadcast(summaries), is_same_bucket, "left")
        .select(*rows.columns, *combined_exprs)
    )


def with_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each value's `frequency` per group, with the cumulative count `rows_so_far` and total `group_rows`."""
    frequencies = rows.groupBy(*keys, column).agg(count("*").alias("frequency"))
    return with_window_measures(
        frequencies,
        keys,
        [column],
        rows_so_far=running_agg(F.sum, "frequency"),
        group_rows=group_agg(F.sum, "frequency"),
    )


def exact_percentiles(column: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Build nearest-rank percentile aggregates over the output of `with_cumulative_counts`."""
    return [
        F.min(
            when(
                col("rows_so_far") * 100 >= col("group_rows") * percentile, col(column)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
