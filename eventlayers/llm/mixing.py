"""Mixing of data sources to target weights using systematic sampling.

Within each source, a prefix sum assigns every document an interval as long as its expected copy count.
The intervals are shifted by one random offset per source, and a document is emitted once for each
integer in its interval, so its copy count is the floor or ceiling of the expected value. Sorting by
size spreads the sample evenly over short and long documents, which keeps a source's sampled word count
within one document of its target. The few documents large enough for that error to matter are assigned
an integer expected count, and the remaining documents are adjusted to compensate.

Sources are never collected to the driver, and prefix sums over a large source are split across tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from eventlayers.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    select_documents,
)
from eventlayers.llm.tasks import stage, workspace
from eventlayers.operators import ordered

# A transform that adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal prefix sums are exact, so they do not depend on how a source is partitioned.
_COPIES_TYPE = "decimal(22, 14)"

# With divisor N, a document is large if it holds over 1/N of its source's words, so a source has fewer than N of them.
_LARGE_DOC_DIVISOR = 25


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`. The None key refers to the null source."""
    map_args = [
        lit(item)
        for source, weight in weights.items()
        if source is not None
        for item in (source, weight)
    ]
    lookup = try_element_at(create_map(*map_args).cast("map<string, double>"), "source")
    weight = when(col("source").isNull(), weights.get(None, default)).otherwise(
        coalesce(lookup, lit(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = ordered.with_window_measures(
            sources, [], [isnull("source"), "source"], rank=ordered.row_number()
        )
        return ranked.withColumn(
            "weight", lit(list(weights))[((col("rank") - 1) % len(weights)).cast("int")]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A budget of `total_share` times the corpus word count is allocated to sources by weight. Each target
    is capped at `max_repeats` times the source size; the excess is redistributed by weight, and is
    dropped only if all sources are capped. Returns one row per input row with `doc_id`, its `size` in
    words, `source_size`, the source's `target`, the sampled word count (`taken`), `copies`, `source`
    and `text_key`. The result is deterministic for the same rows and `seed`.

    Null text has size 0, and a null source forms its own group. Sources with no words or no positive
    weight are not sampled. Duplicate rows and rows with null IDs are treated as ordinary documents;
    ties on size are broken by a seeded hash. Empty input returns an empty DataFrame.
    """
    if total_share < 0 or max_repeats < 0:
        raise ValueError("Neither the share nor the repeats can be negative.")
    with workspace(docs.sparkSession) as persist_result:
        size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
        doc_sizes = stage(
            select_keyed_texts(docs, "source").select(
                *DOC_KEY, "source", size, monotonically_increasing_id().alias("row")
            )
        )
        sources = weighting(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        intervals = ordered.with_window_measures(
            _with_expected_copies(
                doc_sizes, _with_targets(sources, total_share, max_repeats), seed
            ),
            ["source"],
            ["size", xxhash64(lit(seed), *DOC_KEY), "row"],
            line_end=ordered.running_agg(F.sum, "expected"),
        )
        interval_end = col("line_end") + _sampling_offset(seed)
        copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast(
            "long"
        )
        sampled_words = (copies * col("size")).alias("taken")
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
            "source",
            "text_key",
        ]
        return persist_result(intervals.select(*columns))


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` with all input columns, repeated according to the copy counts from `plan_mix`."""
    plan = plan_mix(docs, weighting, total_share, max_repeats, seed)
    return select_documents(docs, plan, col("copies"), also_by=["source"])


def _sampling_offset(seed: int) -> Column:
    """Return a seeded pseudorandom offset in [0, 1) for each source."""
    resolution = 1 << 40
    return (pmod(xxhash64(lit(seed), "source"), lit(resolution)) / resolution).cast(
        _COPIES_TYPE
    )


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "named")
    return df.join(renamed_sources, col("source").eqNullSafe(col("named")), how).drop(
        "named"
    )


def _with_expected_copies(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add each row's `expected` copy count, bounded by the floor and ceiling of its source's sampling rate.

    Large documents are rounded up in a seeded random order until they reach their share of the target word count.
    """
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    size = col("size")
    is_large = size * _LARGE_DOC_DIVISOR > col("source_size")
    source_window = Window.partitionBy("source")
    midpoint = (
        F.sum(size).over(source_window.orderBy(xxhash64(lit(seed), *DOC_KEY), "row"))
        - size / 2
    )
    rounded_rate = when(
        midpoint < rate % 1 * F.sum(size).over(source_window), ceil(rate)
    ).otherwise(floor(rate))
    large_docs = stage(
        _join_on_source(doc_sizes, targets)
        .filter(is_large)
        .withColumn("expected", rounded_rate.cast(_COPIES_TYPE))
    )

    rounding_error = F.sum((rate - col("expected")) * size)
    small_doc_words = F.max("source_size") - F.sum(size)
    corrections = large_docs.groupBy("source").agg(
        try_divide(rounding_error, small_doc_words).alias("correction")
    )
    small_docs = _join_on_source(
        doc_sizes, stage(_join_on_source(targets, corrections, "left"))
    ).filter(~is_large)
    corrected_rate = least(
        greatest(rate + coalesce("correction", lit(0.0)), floor(rate)), ceil(rate)
    )
    return large_docs.unionByName(
        small_docs.withColumn("expected", corrected_rate.cast(_COPIES_TYPE)).drop(
            "correction"
        )
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a shared level, capped at its limit.

    Sources saturate in ascending order of limit / weight. Assuming that the first k sources are saturated
    never overestimates the level, so the true level is the maximum of these estimates over all k.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)
    source_stats = ordered.with_window_measures(
        sources.select(
            "source", "source_size", weight.alias("weight"), limit.alias("limit")
        ),
        [],
        [try_divide("limit", "weight"), "source"],
        limits_before=ordered.preceding_agg(F.sum, "limit"),
        weight_after=ordered.following_agg(F.sum, "weight"),
        corpus_size=ordered.group_agg(F.sum, "source_size"),
    )
    source_stats = stage(source_stats.fillna(0.0, ["limits_before", "weight_after"]))
    remaining_budget = col("corpus_size") * float(total_share) - col("limits_before")
    level = (
        source_stats.agg(
            F.max(try_divide(remaining_budget, col("weight") + col("weight_after")))
        ).first()[0]
        or 0.0
    )
    return source_stats.select(
        "source", "source_size", least("limit", col("weight") * level).alias("target")
    )
