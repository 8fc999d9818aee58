"""End-to-end migrations, from export to bulk requests.

Each stage is a commit under ``folder``. Rerunning an interrupted migration with the same folder
skips the completed stages. Each migration returns its commits keyed by stage name.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length, sha2

from sensorferry.cluster import Cluster
from sensorferry.errors import CountMismatchError, MigrationError
from sensorferry.functions.json_text import to_single_line
from sensorferry.jobs.backfill import backfill_gap
from sensorferry.jobs.export import export_indices
from sensorferry.jobs.load import load_hits
from sensorferry.jobs.publish import publish_table
from sensorferry.operators.reindexing import index_actions, route_by_filename
from sensorferry.settings import (
    CATCH_UP_START,
    DRIVING_LOG_INDICES,
    LIVE_LOWER_BOUND,
    SENSOR_INDICES,
    TARGET_INDEX,
)
from sensorferry.sinks.bulk import read_bulk, write_bulk
from sensorferry.sinks.cluster import BulkSender
from sensorferry.sinks.delivery import Delivery, deliver
from sensorferry.sources.cluster import DOCUMENTS_PER_SLICE, scan_cluster
from sensorferry.sources.dumps import exported_documents, read_exported_hits
from sensorferry.sources.tables import scan_readings
from sensorferry.storage.folders import write_table
from sensorferry.storage.journal import Commit, Journal

# Exported lines are unordered, so duplicates are ranked by their envelope's index and id.
EXPORT_ORDER = ["hit_index", "hit_id"]


def migrate_sensor_data(
    documents: DataFrame,
    folder: str,
    pattern: str = SENSOR_INDICES,
    index: str = TARGET_INDEX,
) -> dict[str, Commit]:
    """Run the initial migration: ``export``, ``clean`` and ``publish`` the sensor indices."""
    journal = _open_journal(
        documents.sparkSession, folder, pattern=pattern, index=index
    )
    stages = _export_and_clean(journal, documents, pattern, since=None)

    def publish(output: str) -> dict:
        return publish_table(
            journal.spark, stages["clean"].folder, f"{output}/actions", index
        )

    return stages | {"publish": journal.once("publish", publish)}


def catch_up_after_cutover(
    documents: DataFrame,
    migrated: DataFrame,
    target: DataFrame,
    folder: str,
    since: datetime = CATCH_UP_START,
    floor: datetime = LIVE_LOWER_BOUND,
    pattern: str = SENSOR_INDICES,
    index: str = TARGET_INDEX,
) -> dict[str, Commit]:
    """Backfill after cutover: ``export`` and ``clean`` recent documents and ``publish`` the gap."""
    spark = documents.sparkSession
    journal = _open_journal(
        spark, folder, pattern=pattern, index=index, since=since, floor=floor
    )
    stages = _export_and_clean(journal, documents, pattern, since)

    def publish(output: str) -> dict:
        candidates = scan_readings(spark, stages["clean"].folder)
        return backfill_gap(
            migrated, candidates, target, f"{output}/actions", floor, index
        )

    return stages | {"publish": journal.once("publish", publish)}


def migrate_driving_logs(
    documents: DataFrame, folder: str, pattern: str = DRIVING_LOG_INDICES
) -> dict[str, Commit]:
    """Migrate the driving logs in three stages: ``export``, ``reindex`` and ``account``.

    ``account`` writes a table of per-index counts from the written files and fails on any mismatch.
    """
    spark = documents.sparkSession
    journal = _open_journal(spark, folder, pattern=pattern)
    dump = journal.once(
        "export", lambda output: export_indices(documents, pattern, output)
    )

    def reindex(output: str) -> dict:
        actions = index_actions(
            route_by_filename(exported_documents(spark, dump.folder))
        )
        return {"sent": write_bulk(actions, f"{output}/actions", split_by_index=True)}

    reindexed = journal.once("reindex", reindex)
    audit = journal.once(
        "account",
        partial(_verify_delivery_counts, spark, dump.folder, reindexed.folder),
    )
    return {"export": dump, "reindex": reindexed, "account": audit}


def transfer_between_clusters(
    spark: SparkSession,
    source: Cluster,
    target: Cluster,
    pattern: str,
    folder: str,
    since: datetime | None = None,
    documents_per_slice: int = DOCUMENTS_PER_SLICE,
) -> Delivery:
    """Copy the matching indices between two live clusters without an intermediate dump.

    Documents keep their index and id, so task retries and reruns create no duplicates.
    """
    documents = scan_cluster(
        spark, source, pattern, since, documents_per_slice=documents_per_slice
    )
    actions = documents.select(
        lit("create").alias("op_type"),
        col("hit_index").alias("target_index"),
        col("hit_id").alias("doc_id"),
        to_single_line("body").alias("body"),
    )
    return deliver(actions.coalesce(target.connections), BulkSender(target), folder)


def _open_journal(spark: SparkSession, folder: str, **settings: object) -> Journal:
    """Open a migration's journal. Completed stages are valid only for their original settings."""
    journal = Journal(spark, folder)
    requested = {name: str(value) for name, value in settings.items()}
    recorded = journal.once("begin", lambda _: requested).facts
    if recorded != requested:
        raise MigrationError(
            f"{folder} holds a migration with other settings: {recorded}"
        )
    return journal


def _export_and_clean(
    journal: Journal, documents: DataFrame, pattern: str, since: datetime | None
) -> dict[str, Commit]:
    dump = journal.once(
        "export", lambda output: export_indices(documents, pattern, output, since)
    )

    def clean(output: str) -> None:
        load_hits(
            read_exported_hits(journal.spark, dump.folder), output, order=EXPORT_ORDER
        )

    return {"export": dump, "clean": journal.once("clean", clean)}


def _verify_delivery_counts(
    spark: SparkSession, dump_folder: str, actions_folder: str, output: str
) -> None:
    lines = route_by_filename(exported_documents(spark, dump_folder)).groupBy(
        "target_index"
    )
    actions = read_bulk(spark, actions_folder).groupBy("target_index")
    exported = lines.agg(count("*").alias("exported"))
    delivered = actions.agg(
        count("*").alias("delivered"),
        count_distinct(sha2("body", 256)).alias("distinct_bodies"),
        F.sum(octet_length("body")).alias("body_bytes"),
    )
    counts = write_table(
        exported.join(delivered, "target_index", "full").fillna(0), output
    )
    mismatch = counts.filter(col("exported") != col("delivered")).first()
    if mismatch is not None:
        raise CountMismatchError(f"exported and delivered documents differ: {mismatch}")
