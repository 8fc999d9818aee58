"""Publish readings to the target, as a folder of bulk requests or through a sender.

``target`` is always a DataFrame of the documents currently in the target.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorferry.cluster import Cluster
from sensorferry.jobs.reports import write_report
from sensorferry.operators.publishing import build_bulk_actions, route_to_index
from sensorferry.operators.target import (
    find_duplicate_documents,
    select_keyed_documents,
    anti_join_on_key,
    find_retryable_readings,
)
from sensorferry.settings import TARGET_INDEX
from sensorferry.sinks.bulk import read_bulk, write_bulk
from sensorferry.sinks.cluster import BulkSender
from sensorferry.sinks.delivery import Delivery, Sender, deliver
from sensorferry.sources.tables import scan_readings
from sensorferry.storage.folders import write_table


def write_readings_as_bulk(
    readings: DataFrame, folder: str, index: str = TARGET_INDEX
) -> int:
    """Write one ``create`` action per reading for ``index`` and return the action count."""
    return write_bulk(build_bulk_actions(route_to_index(readings, index)), folder)


def publish_table(
    spark: SparkSession, table_location: str, folder: str, index: str = TARGET_INDEX
) -> dict:
    """Write bulk requests that create every reading of the table in one index."""
    sent = write_readings_as_bulk(scan_readings(spark, table_location), folder, index)
    return write_report(spark, folder, sent=sent)


def publish_routed(
    spark: SparkSession,
    table_location: str,
    folder: str,
    route: Callable[[DataFrame], DataFrame],
) -> dict:
    """Write bulk ``create`` requests for all readings, split by the index ``route`` assigns."""
    actions = build_bulk_actions(route(scan_readings(spark, table_location)))
    return write_report(
        spark, folder, sent=write_bulk(actions, folder, split_by_index=True)
    )


def deliver_readings(
    readings: DataFrame, sender: Sender, folder: str, index: str = TARGET_INDEX
) -> Delivery:
    """Send every reading directly through ``sender``, and record the results in ``folder``."""
    return deliver(build_bulk_actions(route_to_index(readings, index)), sender, folder)


def send_requests(
    spark: SparkSession, requests_folder: str, cluster: Cluster, folder: str
) -> Delivery:
    """Send the requests in any job's output to a cluster, and record the results in ``folder``."""
    actions = read_bulk(spark, requests_folder).coalesce(cluster.connections)
    return deliver(actions, BulkSender(cluster), folder)


def resume_publish(
    readings: DataFrame, target: DataFrame, folder: str, index: str = TARGET_INDEX
) -> dict:
    """Resume an aborted upload by writing requests only for readings missing from the target."""
    missing = anti_join_on_key(readings, select_keyed_documents(target, index))
    sent = write_readings_as_bulk(missing, folder, index)
    return write_report(
        readings.sparkSession, folder, sent=sent, skipped=readings.count() - sent
    )


def replay_failed(
    readings: DataFrame,
    errors: DataFrame,
    target: DataFrame,
    folder: str,
    index: str = TARGET_INDEX,
) -> dict:
    """Write retry requests for readings that an overloaded target rejected and is still missing."""
    failed = select_keyed_documents(errors, index)
    existing = select_keyed_documents(target, index)
    sent = write_readings_as_bulk(
        find_retryable_readings(readings, failed, existing), folder, index
    )
    return write_report(readings.sparkSession, folder, sent=sent)


def dedupe_target(target: DataFrame, folder: str) -> DataFrame:
    """Write delete requests for duplicates to ``<folder>/actions``, keeping the first occurrence.

    The returned table, ``<folder>/deletions``, maps each deleted document to the one retained.
    """
    deletions = find_duplicate_documents(target).select(
        "seq_no", lit("delete").alias("op_type"), "hit_index", "hit_id", "kept_hit_id"
    )
    deletions = write_table(deletions, f"{folder}/deletions")
    actions = deletions.withColumnsRenamed(
        {"hit_index": "target_index", "hit_id": "doc_id"}
    )
    deleted = write_bulk(actions, f"{folder}/actions")
    write_report(target.sparkSession, folder, deleted=deleted)
    return deletions
