"""Tests that digests are compact in shuffles and storage while preserving their string values and sort order."""

from pathlib import Path
from unittest.mock import patch

from pyspark.sql.functions import col, sha2

from eventlayers import Run
from eventlayers.functions.digests import pack_digests, unpack_digests
from eventlayers.plans import bronze
from eventlayers.queries.workspace import make_temp_table
from tests.rows import make_raw_df, collect_dicts, make_df, at_minute, record, values


def test_packing_round_trips_strings_and_preserves_sort_order(spark):
    prefixes = [
        "",
        "0",
        "9",
        "a",
        "f",
        "09",
        "0" * 63,
        "f" * 63,
        "0" * 64,
        "f" * 64,
        "9" + "f" * 63,
        "a" + "0" * 63,
    ]
    suffixes = ["", "\0", "\n", "/", "0", "9", ":", "A", "`", "a", "f", "g", "é"]
    texts = sorted({prefix + suffix for prefix in prefixes for suffix in suffixes})
    packed_df = pack_digests(
        make_df(spark, ({"pk": text} for text in [*reversed(texts), None]), "pk string")
    )
    assert [
        row["pk"] for row in collect_dicts(unpack_digests(packed_df.orderBy("pk")))
    ] == [None, *texts]


def test_packed_and_stored_digests_are_about_half_the_hex_size(spark):
    digests_df = spark.range(5000).select(
        sha2(col("id").cast("string"), 256).alias("pk")
    )
    table = make_temp_table(digests_df, "digests")
    table.append(digests_df)
    assert set(map(len, values(pack_digests(digests_df), "pk"))) == {33}
    assert values(table.read(), "pk") == values(digests_df, "pk")
    assert (
        0
        < sum(
            file.stat().st_size
            for file in Path(table.folder.removeprefix("file:")).glob("part-*")
        )
        < 5000 * 40
    )


def test_batch_is_staged_without_feature_hash(spark, lake):
    bronze.ingest_records(
        make_raw_df(spark, record("ann")), lake.bronze, Run.at(at_minute(1))
    )
    with patch.object(bronze, "stage", wraps=bronze.stage) as stage_spy:
        bronze.ingest_records(
            make_raw_df(spark, *map(record, ["ann", "bo", "bo"])),
            lake.bronze,
            Run.at(at_minute(2)),
        )
    assert not any(
        "feature_hash" in call.args[0].columns for call in stage_spy.call_args_list
    )
    assert values(lake.bronze.read(), "user_id") == ["ann", "bo"]
