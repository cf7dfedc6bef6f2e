"""Tests that physical plans scale: shuffle counts, filter pushdown, pruning and skew handling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, udf

from eventlayers.models import recommendations
from eventlayers.operators import cdc
from eventlayers.operators.keys import aggregate_by_key
from eventlayers.plans import silver
from eventlayers.queries import behaviour, ingestion, monitoring, state, steps
from eventlayers.scratch import stage
from eventlayers.session import temporary_settings
from eventlayers.sources import inventory
from eventlayers.sources.dataset import load
from eventlayers.sources.tables import ParquetTable
from tests.rows import change, make_bronze_df, get_physical_plan, make_silver_df, values

_NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_LARGE_DATA_CONFIG = _NO_BROADCAST_CONFIG | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def _count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (steps.json_ingest, 0),
        (steps.row_fingerprint, 0),
        (steps.snapshot_stamp, 1),
        (state.silver_as_of, 1),
        (behaviour.user_sessions, 2),
        (monitoring.approx_hot_keys, 2),
        (steps.quality_verdict, 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_joins(
    spark, small_data, query, shuffles
):
    plan = get_physical_plan(query(spark, small_data))
    assert _count_shuffles(plan) == shuffles
    assert not re.search("Python|Join|Cartesian", plan)


def test_get_live_events_aggregates_before_shuffle_and_prunes_payload(
    spark, small_data
):
    plan = get_physical_plan(
        cdc.get_live_events(load(spark, small_data, "bronze_events"))
    )
    before_shuffle = plan.partition("Exchange")[2]
    assert "partial_max" in before_shuffle and "Window" not in plan
    assert "IsNotNull(user_id), IsNotNull(event_type)" in before_shuffle
    assert "page" not in plan.partition("ReadSchema")[2]


def test_partition_lookup_reads_one_partition(spark, awkward_data):
    plan = get_physical_plan(state.partition_lookup(spark, awkward_data))
    assert re.search(
        r"\(1 paths\)\[[^,\]]*event_type=click/event_date=2025-06-17\]", plan
    )


def test_model_input_filter_is_pushed_down(spark, small_data):
    assert "EqualTo(model_input_flag,true)" in get_physical_plan(
        ingestion.model_inputs(spark, small_data)
    )


def test_get_changed_key_history_does_not_shuffle_change_log(spark, small_data):
    change_log = load(spark, small_data, "bronze_events")
    plan = get_physical_plan(
        cdc.get_changed_key_history(
            change_log, change_log.filter(col("ingestion_ts") >= state.LATE_BATCH_START)
        )
    )
    assert _count_shuffles(plan.partition("BroadcastExchange")[0]) == 0


def test_lookup_key_locations_shuffles_only_batch_side(spark, lake):
    lake.silver.append(
        make_silver_df(spark, change("k"), change("other", event_type="view"))
    )
    with temporary_settings(spark, _NO_BROADCAST_CONFIG), inventory.key_index(
        lake.silver
    ) as index:
        locations_df = inventory.lookup_key_locations(
            make_bronze_df(spark, change("k")), index
        )
        plan_parts = get_physical_plan(locations_df).partition("Bucketed: true")
        assert values(locations_df, "event_type") == ["click"]
    assert "SortMergeJoin" in plan_parts[0] and _count_shuffles(
        plan_parts[0]
    ) == 0 < _count_shuffles(plan_parts[2])


def test_upsert_reads_changes_once(spark, lake):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda pk: read_count.add(1) or pk).asNondeterministic()
    lake.silver.append(make_silver_df(spark, change("k")))
    silver.upsert(
        make_bronze_df(spark, change("k", "U", 5)).withColumn("pk", counting_udf("pk")),
        lake.silver,
    )
    assert read_count.value == 1


def test_null_profile_avoids_hash_partitioning(spark, small_data):
    assert "hashpartitioning" not in get_physical_plan(
        steps.null_profile(spark, small_data)
    )


def test_change_feed_filters_to_changed_keys_before_aggregation(spark, small_data):
    assert (
        "LeftSemi"
        in get_physical_plan(state.silver_change_feed(spark, small_data)).partition(
            "partial_max_by"
        )[2]
    )


def test_recommendations_skew_join_spreads_hot_user_across_tasks(spark):
    visits_df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'bot', string(id)) AS user_id", "string(id) AS path"
    )
    hot_keys = recommendations._HotKeys.of(visits_df)
    users_df = stage(visits_df.select("user_id").distinct())
    with temporary_settings(
        spark, _NO_BROADCAST_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = recommendations._skew_join(
            visits_df, users_df, ["user_id"], hot_keys.user
        )
        rows_per_task = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 9000 and max(rows_per_task) < 1000


def test_replace_keys_splits_hot_key_across_tasks(spark, lake):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS pk", "uuid() AS run_id"
    )
    lake.silver.append(
        lake.silver.read_or_empty().unionByName(df, allowMissingColumns=True),
        cluster=False,
    )
    with temporary_settings(spark, _LARGE_DATA_CONFIG), patch.object(
        ParquetTable, "rewrite"
    ) as mock_rewrite:
        lake.silver.replace_keys(
            stage(df.select("pk").distinct()), lake.silver.read(()), {(None, None)}
        )
        merged_df = mock_rewrite.call_args.args[0]
        assert merged_df.collect() == []
    assert "skew=true" in get_physical_plan(merged_df)


def test_self_joins_to_aggregates_use_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS pk", "sha1(string(id)) AS payload"
    )
    with temporary_settings(spark, _LARGE_DATA_CONFIG):
        for joined_df in (
            df.join(aggregate_by_key(df, ["pk"], count("*")), "pk"),
            cdc.get_changed_key_history(df, df),
        ):
            assert len(
                joined_df.collect()
            ) == 60_000 and "skew=true" in get_physical_plan(joined_df)


def test_plan_upsert_uses_one_shuffle_and_no_join(spark):
    existing_df = make_silver_df(spark, change("k"), change("other"))
    changes_df = make_bronze_df(spark, change("k", "U", 5), change("k"))
    actions_df = cdc.plan_upsert(existing_df, changes_df, ["event_type"])
    assert _count_shuffles(
        get_physical_plan(actions_df)
    ) == 1 and "Join" not in get_physical_plan(actions_df)
    assert values(actions_df, "pk", "action", "row.op") == [("k", "updated", "U")]


@pytest.mark.parametrize(
    ("place", "is_shuffled"), [("id div 16", False), ("id % 16", True)]
)
def test_append_copy_shuffles_only_unclustered_input(
    spark, tmp_path, place, is_shuffled
):
    df = spark.range(0, 256, 1, 16).selectExpr("id", f"{place} AS place")
    with patch.object(ParquetTable, "append") as mock_append:
        ParquetTable(spark, str(tmp_path / "copy"), df.schema, ("place",)).append_copy(
            df
        )
    mock_append.assert_called_once_with(df, cluster=is_shuffled)
