"""Queries that migrate the schemaless driving logs or validate their copies in the target."""

from pyspark.sql import DataFrame, SparkSession

from sensorferry.audits import copies, fields
from sensorferry.jobs import migrate, reindex
from sensorferry.operators.reindexing import select_sendable_hits
from sensorferry.sources.tables import load, load_tables
from sensorferry.storage.folders import scratch_folder


def _load_hits_and_copies(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return select_sendable_hits(load(spark, tables, "drive_dump")), load(
        spark, tables, "drive_copies"
    )


def migrate_driving_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Export and reindex the driving logs, and return a per-index reconciliation report."""
    documents = load(spark, tables, "source_docs")
    stages = migrate.migrate_driving_logs(documents, scratch_folder(spark, "migration"))
    return spark.read.parquet(stages["account"].folder)


def resume_reindex(spark: SparkSession, tables: str) -> DataFrame:
    """Reindex the dumped driving logs that have no matching copy in the target."""
    inputs = load_tables(spark, tables, "drive_dump", "drive_copies")
    return reindex.resume_reindex(*inputs, scratch_folder(spark, "reindex"))


def compare_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each trip's target copies match its dumped documents."""
    return copies.compare_documents(*_load_hits_and_copies(spark, tables))


def diff_document_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fields that differ between a trip's dumped document and its target copy."""
    return copies.diff_document_fields(*_load_hits_and_copies(spark, tables))


def verify_reindex(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each index contains exactly the dumped documents."""
    return copies.verify_reindex(*_load_hits_and_copies(spark, tables))


def infer_target_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Infer field types for the driving-log indices and report type conflicts."""
    return fields.infer_target_mapping(
        select_sendable_hits(load(spark, tables, "drive_dump"))
    )
