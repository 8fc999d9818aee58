"""Validate and profile dump folders before loading."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from sensorferry.audits.files import count_per_file
from sensorferry.errors import BadInputError
from sensorferry.jobs.reports import write_report
from sensorferry.session import overridden
from sensorferry.sources.arrays import explode_array_hits, scan_files, split_arrays
from sensorferry.sources.dumps import bad_lines, scan_lines
from sensorferry.storage.folders import materialize, write_table


def validate_dump_folder(
    spark: SparkSession, dump_folder: str, quarantine: str
) -> DataFrame:
    """Write every line that yields no hit to ``quarantine``, with its file and reason."""
    return write_table(bad_lines(scan_lines(spark, dump_folder)), quarantine)


def write_manifest(spark: SparkSession, dump_folder: str, location: str) -> DataFrame:
    """Write line, blank-line and byte counts for every non-empty dump file in a folder."""
    return write_table(count_per_file(scan_lines(spark, dump_folder)), location)


def read_array_dumps(
    spark: SparkSession,
    dump_folder: str,
    quarantine: str,
    exclude: Collection[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read raw hits from a folder of JSON array files.

    A file that is not a single complete array is skipped entirely, and its name is written to
    ``quarantine``. With ``strict``, such a file also fails the run.
    """
    file_names, contents = scan_files(spark, dump_folder, exclude)
    # Spark's default 4 MB file open cost would limit each task to 32 of these small files.
    with overridden(spark, {"spark.sql.files.openCostInBytes": "128k"}):
        arrays = materialize(split_arrays(contents), "arrays")
    malformed_files = write_table(
        file_names.join(arrays, "file_name", "left_anti"), quarantine
    )
    metrics = write_report(spark, quarantine, broken_files=malformed_files.count())
    if strict and metrics["broken_files"]:
        raise BadInputError(
            f"{malformed_files.first()[0]} is not one JSON array; see {quarantine}"
        )
    return explode_array_hits(arrays)
