"""Command-line interface with one subcommand per job, for use with a scheduler or `spark-submit`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventlayers import schemas
from eventlayers.functions.times import HOUR
from eventlayers.lake import Lake
from eventlayers.plans import bronze, gold, medallion, quality, silver, upkeep
from eventlayers.queries.registry import get_named_queries
from eventlayers.run import Run, utc
from eventlayers.session import STARTUP_CONFIG, apply_recommended_config
from eventlayers.streaming import ingest as streaming_ingest
from eventlayers.streaming.batches import StreamConfig

# Exit code when the quality checks complete but report failures. A crash exits with 1.
EXIT_CHECKS_FAILED = 3

Command = Callable[[SparkSession, Namespace], int | None]


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    declared_fields = (
        StructType.fromDDL(options.extra_fields).fields if options.extra_fields else []
    )
    catch_all_fields = [schemas.FURTHER_FIELDS] if options.keep_further_fields else []
    return Lake.at(
        spark, options.lake, options.database, declared_fields + catch_all_fields
    )


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Take a landing folder through Bronze, Silver and the quality report to Gold."""
    lake = _open_lake(spark, options)
    medallion.run_from_landing_folder(
        options.landing, lake, options.run, options.lookback, options.require_quality
    )


def _run_bronze(spark: SparkSession, options: Namespace) -> None:
    """Append the records of the new files in a landing folder to Bronze."""
    lake = _open_lake(spark, options)
    bronze.ingest_landing_folder(
        options.landing,
        lake.bronze,
        lake.corrupt_documents,
        options.run,
        options.lookback,
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Append each file in a landing folder to Bronze once, as it arrives."""
    lake = _open_lake(spark, options)
    stream_config = StreamConfig(options.checkpoint, options.every)
    streaming_ingest.ingest_landing_folder(
        options.landing,
        lake.bronze,
        lake.corrupt_documents,
        stream_config,
        options.max_files,
    ).awaitTermination()


def _run_silver(spark: SparkSession, options: Namespace) -> None:
    """Merge the outstanding Bronze runs into Silver."""
    lake = _open_lake(spark, options)
    rolled_back_run_ids = silver.get_rolled_back_run_ids(lake.undone_runs)
    if options.rebuild:
        silver.build_silver(
            lake.bronze,
            lake.silver,
            rolled_back_run_ids,
            drop_unlogged=options.drop_unlogged,
        )
    else:
        silver.merge_pending_runs(
            lake.bronze, lake.silver, lake.merged_runs, rolled_back_run_ids
        )


def _run_quality(spark: SparkSession, options: Namespace) -> int:
    """Check Silver and replace the quality report."""
    lake = _open_lake(spark, options)
    passed = quality.check_silver(lake.silver, lake.quality_report, options.run)
    return EXIT_CHECKS_FAILED if options.require_quality and not passed else 0


def _run_gold(spark: SparkSession, options: Namespace) -> None:
    """Publish and audit the day's snapshot of user features."""
    lake = _open_lake(spark, options)
    gold.publish_snapshot(lake.silver, lake.gold, lake.audit_log, options.run)


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the Gold snapshots of a range of days."""
    lake = _open_lake(spark, options)
    lake.silver.require_whole()
    gold.backfill(
        lake.silver.read(),
        lake.gold,
        options.first_day,
        options.last_day,
        options.run_hour * HOUR,
    )


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of Bronze without repeats and old, superseded versions."""
    bronze.write_compacted_copy(
        _open_lake(spark, options).bronze, options.output, options.horizon
    )


def _run_rollback(spark: SparkSession, options: Namespace) -> None:
    """Take the changes of some ingest runs back out of Silver and the newest Gold snapshot."""
    upkeep.roll_back_runs(_open_lake(spark, options), options.run_ids)


def _run_tidy(spark: SparkSession, options: Namespace) -> None:
    """Clear old versions, tombstones and invalid rows out of Silver, and merge its small files."""
    upkeep.compact_silver(_open_lake(spark, options).silver).groupBy().sum().show()


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    """Remove all rows of some users from Bronze, Silver and Gold."""
    upkeep.erase_users(
        _open_lake(spark, options), spark.read.parquet(options.users), options.run
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a dataset folder."""
    result = get_named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parse_lookback(hours: str) -> timedelta | None:
    return None if hours == "all" else float(hours) * HOUR


def build_parser() -> ArgumentParser:
    lake_args, time_args, landing_args, lookback_args, quality_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument(
        "--lake", required=True, help="the folder that holds all layers"
    )
    lake_args.add_argument(
        "--database", help="also register the layers as tables of this database"
    )
    lake_args.add_argument(
        "--extra-fields",
        help="more raw fields for Bronze to keep, such as 'app_version string'",
    )
    lake_args.add_argument(
        "--keep-further-fields",
        action="store_true",
        help="let Bronze keep undeclared fields too",
    )
    time_args.add_argument(
        "--at",
        dest="run",
        type=Run.at,
        default=Run.now(),
        help="the run's time; now by default",
    )
    landing_args.add_argument(
        "--landing", required=True, help="the folder of raw JSON files"
    )
    lookback_args.add_argument(
        "--lookback",
        type=_parse_lookback,
        help="skip changes more hours late than this; 'all' by default",
    )
    quality_args.add_argument(
        "--require-quality", action="store_true", help="fail if Silver fails its checks"
    )

    parser = ArgumentParser(
        prog="eventlayers", description="Build and maintain a layered clickstream lake."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command(
        "run",
        _run_pipeline,
        lake_args,
        time_args,
        landing_args,
        lookback_args,
        quality_args,
    )
    add_command(
        "bronze", _run_bronze, lake_args, time_args, landing_args, lookback_args
    )
    add_command("quality", _run_quality, lake_args, time_args, quality_args)
    add_command("gold", _run_gold, lake_args, time_args)
    add_command("tidy", _run_tidy, lake_args)
    add_command("rollback", _run_rollback, lake_args).add_argument(
        "run_ids", nargs="+", help="the runs to undo"
    )
    add_command("erase", _run_erase, lake_args, time_args).add_argument(
        "--users", required=True, help="a Parquet table of user_id"
    )

    silver_parser = add_command("silver", _run_silver, lake_args)
    silver_parser.add_argument(
        "--rebuild", action="store_true", help="resolve all of Bronze anew"
    )
    silver_parser.add_argument(
        "--drop-unlogged",
        action="store_true",
        help="let a rebuild drop events that Bronze lacks",
    )

    stream_parser = add_command("stream", _run_stream, lake_args, landing_args)
    stream_parser.add_argument(
        "--checkpoint",
        required=True,
        help="a lasting, shared folder for the stream's progress",
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files of each kind in one batch"
    )

    backfill_parser = add_command("backfill", _run_backfill, lake_args)
    backfill_parser.add_argument("--first-day", required=True, type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", required=True, type=date.fromisoformat)
    backfill_parser.add_argument(
        "--run-hour", type=float, default=6, help="the UTC hour of each day's run"
    )

    compact_parser = add_command("compact", _run_compact, lake_args)
    compact_parser.add_argument(
        "--horizon", required=True, type=utc, help="history from this time on is kept"
    )
    compact_parser.add_argument("--output", required=True, help="a new folder")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventlayers").setLevel(logging.INFO)
    spark = apply_recommended_config(
        SparkSession.builder.appName("eventlayers")
        .config(map=STARTUP_CONFIG)
        .getOrCreate()
    )
    return options.command(spark, options) or 0
