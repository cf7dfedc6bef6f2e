"""Tests for window functions over skewed keys and for filtering large tables by key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lead, row_number, struct

from eventlayers.operators import ordered
from eventlayers.operators.keys import filter_by_keys
from eventlayers.session import temporary_settings
from tests.equivalence import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key in a narrow time range. Keys and values can be null."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 300) END AS key",
        "nullif(if(id % 2 = 0, id div 100, id * 1000), 0) AS time",
        "id",
        "if(id % 5 > 0 AND id NOT BETWEEN 2000 AND 3000, hash(id) % 100, NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_native_window_functions(skewed, keys):
    group_window = Window.partitionBy(*keys)
    asc_window = group_window.orderBy("time", "id")
    desc_window = group_window.orderBy(desc("time"), desc("id"))
    preceding_frame = Window.unboundedPreceding, -1
    pairs = {
        "number": (ordered.row_number(), row_number().over(asc_window).cast("long")),
        "sum": (ordered.running_agg(F.sum, "value"), F.sum("value").over(asc_window)),
        "min": (ordered.running_agg(F.min, "value"), F.min("value").over(asc_window)),
        "before": (
            ordered.preceding_agg(F.max, "value"),
            F.max("value").over(asc_window.rowsBetween(*preceding_frame)),
        ),
        "after": (
            ordered.following_agg(F.sum, "value"),
            F.sum("value").over(desc_window.rowsBetween(*preceding_frame)),
        ),
        "all": (ordered.group_agg(F.sum, "value"), F.sum("value").over(group_window)),
        "next": (ordered.lead_row("value"), lead(struct("value")).over(asc_window)),
    }
    result_df = ordered.with_window_measures(
        skewed, keys, ["time", "id"], **{name: pair[0] for name, pair in pairs.items()}
    )
    assert_same_rows(
        result_df.toArrow(),
        skewed.withColumns({name: pair[1] for name, pair in pairs.items()}).toArrow(),
    )


def test_hot_key_is_split_into_small_window_partitions(skewed):
    partition_size = ordered.WindowMeasure(
        count("*").over,
        count("*"),
        lambda size, _: size,
        lambda local_size, _: local_size,
    )
    result_df = ordered.with_window_measures(
        skewed, ["key"], ["time", "id"], size=partition_size
    )
    assert result_df.agg(F.max("size")).first()[0] < 6000 / 16


def test_query_planning_scales_to_many_shuffle_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        numbered_df = ordered.with_window_measures(
            spark.range(100), [], ["id"], number=ordered.row_number()
        )
        assert sorted(numbered_df.collect()) == [(n, n + 1) for n in range(100)]


def test_filter_by_keys_returns_exactly_matching_rows_including_null_keys(spark):
    df = spark.range(15_000).selectExpr("nullif(id % 5000, 0) AS key")
    keys_df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS key")
    counts_by_key = dict(
        filter_by_keys(df, keys_df, ["key"]).groupBy("key").count().collect()
    )
    assert counts_by_key == dict.fromkeys([None, *range(1, 500)], 3)
