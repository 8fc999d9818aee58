"""Command-line interface. Each @command function is a subcommand whose parameters are its options.

Clusters are specified by URL. Credentials are read from environment variables: SOURCE_USERNAME and
SOURCE_PASSWORD, TARGET_USERNAME and TARGET_PASSWORD.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from sensorferry import settings
from sensorferry.cluster import Cluster
from sensorferry.errors import MigrationError
from sensorferry.jobs import (
    backfill,
    export,
    load,
    migrate,
    publish,
    reindex,
    retire,
    screen,
)
from sensorferry.operators.publishing import route_by_year
from sensorferry.plans.catalog import discover_queries
from sensorferry.schema import (
    BULK_ERROR_SCHEMA,
    DOCUMENT_SCHEMA,
    SENSOR_HIT_SCHEMA,
    TARGET_READING_SCHEMA,
)
from sensorferry.session import build_session
from sensorferry.sinks.delivery import Delivery
from sensorferry.sources.cluster import fetch_first_upload, scan_cluster
from sensorferry.sources.tables import scan_readings
from sensorferry.storage.keyed_table import KeyedTable
from sensorferry.streaming import dumps, readings, uploads
from sensorferry.streaming.runner import Pace

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable] = {}

STREAMS = {
    "clean": readings.clean_arriving_hits,
    "ingest": dumps.ingest_dump_folder,
    "reindex": dumps.reindex_arriving_dumps,
    "dedupe": uploads.dedupe_uploads,
    "sliding-co2": uploads.track_sliding_co2,
    "device-activity": uploads.track_device_activity,
}


def command(function: Callable) -> Callable:
    """Register a function as the subcommand of the same name."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def export_indices(
    spark: SparkSession,
    source: str,
    output: str,
    pattern: str = settings.SENSOR_INDICES,
    since: datetime | None = None,
) -> None:
    """Export matching indices to dump files from a cluster or a Parquet table of its documents."""
    export.export_indices(
        _read_documents(spark, source, pattern, since), pattern, output, since
    )


@command
def validate_dump(spark: SparkSession, dump: str, output: str) -> None:
    """Write the dump lines that yield no hit, and show their counts by reason."""
    screen.validate_dump_folder(spark, dump, output).groupBy("reason").count().show()


@command
def manifest(spark: SparkSession, dump: str, output: str) -> None:
    """Write a manifest of line and byte counts per dump file, and show the first rows."""
    screen.write_manifest(spark, dump, output).show()


@command
def load_dump(
    spark: SparkSession,
    dump: str,
    table: str,
    strict: bool = False,
    keep_zero_temp: bool = False,
    only: list | None = None,
    skip: list | None = None,
) -> None:
    """Clean a dump folder and merge it into a keyed table."""
    load.load_dump_folder(
        spark, dump, table, strict, not keep_zero_temp, only, skip or ()
    )


@command
def load_hits(
    spark: SparkSession, hits: str, table: str, files_per_commit: int = 1_000
) -> None:
    """Merge a Parquet table of decoded hits into a keyed table, skipping already merged files."""
    load.load_hits_by_file(
        spark.read.schema(SENSOR_HIT_SCHEMA).parquet(hits), table, files_per_commit
    )


@command
def adopt_table(spark: SparkSession, parquet: str, table: str) -> None:
    """Initialize a keyed table from a Parquet table of readings without modifying the source."""
    KeyedTable.for_writing(spark, table).adopt(parquet)


@command
def list_superseded(spark: SparkSession, table: str) -> None:
    """List a keyed table's folders that were superseded by later merges. Nothing is deleted."""
    for folder in KeyedTable(spark, table).superseded():
        print(folder)


@command
def publish_table(
    spark: SparkSession,
    table: str,
    output: str,
    index: str = settings.TARGET_INDEX,
    by_year: bool = False,
) -> None:
    """Write bulk requests for every reading in a table."""
    if by_year:
        publish.publish_routed(spark, table, output, route_by_year)
    else:
        publish.publish_table(spark, table, output, index)


@command
def backfill_gap(
    spark: SparkSession,
    migrated: str,
    candidates: str,
    target: str,
    output: str,
    floor: datetime = settings.LIVE_LOWER_BOUND,
    index: str = settings.TARGET_INDEX,
) -> None:
    """Write bulk requests for the readings between the migration and the first live upload."""
    input_dfs = scan_readings(spark, migrated), scan_readings(spark, candidates)
    backfill.backfill_gap(
        *input_dfs, _read_uploads(spark, target, index, floor), output, floor, index
    )


@command
def backfill_rooms(
    spark: SparkSession,
    migrated: str,
    candidates: str,
    target_table: str,
    output: str,
    floor: datetime = settings.LIVE_LOWER_BOUND,
) -> None:
    """Write bulk requests for the readings in each room's cutover gap."""
    input_dfs = scan_readings(spark, migrated), scan_readings(spark, candidates)
    backfill.backfill_gap_per_room(
        *input_dfs, _read_target_table(spark, target_table), output, floor
    )


@command
def resume_publish(
    spark: SparkSession, table: str, target_table: str, output: str
) -> None:
    """Write bulk requests for a table's readings that are missing from the target."""
    publish.resume_publish(
        scan_readings(spark, table), _read_target_table(spark, target_table), output
    )


@command
def replay_failed(
    spark: SparkSession, table: str, errors: str, target_table: str, output: str
) -> None:
    """Write bulk requests for readings rejected due to overload and still missing from the target."""
    input_dfs = scan_readings(spark, table), spark.read.schema(
        BULK_ERROR_SCHEMA
    ).parquet(errors)
    publish.replay_failed(*input_dfs, _read_target_table(spark, target_table), output)


@command
def dedupe_target(spark: SparkSession, target_table: str, output: str) -> None:
    """Write bulk requests that delete the target's duplicate documents."""
    publish.dedupe_target(_read_target_table(spark, target_table), output)


@command
def reindex_dumps(
    spark: SparkSession, dump: str, output: str, strict: bool = False
) -> None:
    """Write bulk requests that copy each dump file to the index named after it."""
    reindex.reindex_dumps(spark, dump, output, strict)


@command
def restore_dumps(
    spark: SparkSession, dumps: list, output: str, strict: bool = False
) -> None:
    """Write bulk requests for each file in the dump folders that has no corrupt lines."""
    reindex.restore_dump_folders(
        spark, {folder: folder for folder in dumps}, output, strict
    )


@command
def retire_source(
    spark: SparkSession, source: str, target_table: str, copies: str, output: str
) -> None:
    """Archive every source cluster document that is missing from the target."""
    driving_logs_df = _read_documents(
        spark, copies, settings.DRIVING_LOG_INDICES, role="TARGET"
    )
    readings_df = _read_target_table(spark, target_table)
    retire.retire_source_cluster(
        _read_documents(spark, source, ".*"), readings_df, driving_logs_df, output
    )


@command
def send(spark: SparkSession, requests: str, target: str, output: str) -> None:
    """Send the bulk requests in any job's output to a cluster."""
    delivery = publish.send_requests(
        spark, requests, _build_cluster(target, "TARGET"), output
    )
    _require_delivered(delivery, output)


@command
def migrate_sensor_data(spark: SparkSession, source: str, output: str) -> None:
    """Export, clean and publish all sensor data. Rerun to resume after an interruption."""
    migrate.migrate_sensor_data(
        _read_documents(spark, source, settings.SENSOR_INDICES), output
    )


@command
def catch_up(
    spark: SparkSession,
    source: str,
    migrated: str,
    target: str,
    output: str,
    since: datetime = settings.CATCH_UP_START,
    floor: datetime = settings.LIVE_LOWER_BOUND,
) -> None:
    """Export and clean recent sensor data, and backfill the cutover gap."""
    documents_df = _read_documents(spark, source, settings.SENSOR_INDICES, since)
    uploads_df = _read_uploads(spark, target, settings.TARGET_INDEX, floor)
    migrated_df = scan_readings(spark, migrated)
    migrate.catch_up_after_cutover(
        documents_df, migrated_df, uploads_df, output, since, floor
    )


@command
def migrate_driving_logs(spark: SparkSession, source: str, output: str) -> None:
    """Export and reindex the driving logs, and reconcile document counts."""
    migrate.migrate_driving_logs(
        _read_documents(spark, source, settings.DRIVING_LOG_INDICES), output
    )


@command
def transfer(
    spark: SparkSession, source: str, target: str, pattern: str, output: str
) -> None:
    """Copy matching indices directly from one cluster to another."""
    clusters = _build_cluster(source, "SOURCE"), _build_cluster(target, "TARGET")
    _require_delivered(
        migrate.transfer_between_clusters(spark, *clusters, pattern, output), output
    )


@command
def stream(
    spark: SparkSession,
    name: str,
    folder: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job on a folder's files, once or at a trigger interval like '5 minutes'."""
    _resolve_choice(STREAMS, name)(
        spark, folder, output, Pace(interval)
    ).awaitTermination()


@command
def list_queries(spark: SparkSession) -> None:
    """Print the name and description of every named query."""
    for name, function in discover_queries().items():
        print(f"{name:30}{function.__doc__}")


@command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query on a folder of tables, and write the result or show its first rows."""
    result_df = _resolve_choice(discover_queries(), name)(spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sensorferry").setLevel(logging.INFO)
    try:
        options.pop("run")(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except MigrationError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorferry", epilog=__doc__.split("\n\n")[1]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    arg_type = get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
    options = {
        bool: {"action": "store_true"},
        list: {"nargs": "*"},
        datetime: {"type": datetime.fromisoformat},
    }.get(arg_type, {"type": arg_type})
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def _resolve_choice(choices: dict[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise MigrationError(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]


def _is_url(location: str) -> bool:
    return location.startswith(("http://", "https://"))


def _build_cluster(url: str, role: str) -> Cluster:
    return Cluster(
        url, os.environ.get(f"{role}_USERNAME"), os.environ.get(f"{role}_PASSWORD", "")
    )


def _read_documents(
    spark: SparkSession,
    source: str,
    pattern: str,
    since: datetime | None = None,
    role: str = "SOURCE",
) -> DataFrame:
    if _is_url(source):
        return scan_cluster(spark, _build_cluster(source, role), pattern, since)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(source)


def _read_uploads(
    spark: SparkSession, target: str, index: str, floor: datetime
) -> DataFrame:
    if _is_url(target):
        return fetch_first_upload(spark, _build_cluster(target, "TARGET"), index, floor)
    return _read_target_table(spark, target)


def _read_target_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(TARGET_READING_SCHEMA).parquet(location)


def _require_delivered(delivery: Delivery, output: str) -> None:
    rejected_count = delivery.dead_letters.count()
    log.info("%d documents were delivered", delivery.results.count() - rejected_count)
    if rejected_count:
        raise MigrationError(
            f"{rejected_count} documents were refused; they are in {output}/dead_letters"
        )
