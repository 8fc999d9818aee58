"""Reader for dump files that each contain a single JSON array of envelopes.

A JSON array is not splittable, so one task parses each file; these dumps come as many small files.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from sensorferry.functions.columns import evaluate_once
from sensorferry.functions.file_names import is_dump
from sensorferry.functions.json_text import parse_array
from sensorferry.schema import FIELDS, TEXT
from sensorferry.sources.dumps import SCAN_OPTIONS, relative_file_path, decode_file_name
from sensorferry.sources.envelopes import decode_hits
from sensorferry.sources.odd_names import is_special_name, scan_special_name_files
from sensorferry.storage.folders import listed_paths


def scan_files(
    spark: SparkSession, folder: str, exclude: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of non-excluded dumps: ``file_name`` alone, and with ``content``.

    Spark produces no row for an empty file, so only the first DataFrame lists every file.
    """
    is_selected = is_dump("file_name", deny=exclude)
    regular_file_filter = is_selected & ~is_special_name(col("file_name"))
    binary_df = spark.read.format("binaryFile").options(**SCAN_OPTIONS).load(folder)
    listing_df = listed_paths(binary_df, folder).select(
        decode_file_name(col("path")).alias("file_name")
    )
    files_df = binary_df.select(
        decode_file_name(relative_file_path(spark, folder)).alias("file_name"),
        col("content").cast(TEXT),
    )
    names_df = listing_df.filter(regular_file_filter)
    contents_df = files_df.filter(regular_file_filter)
    if (special_name_df := scan_special_name_files(spark, folder, is_selected)) is None:
        return names_df, contents_df
    return names_df.union(special_name_df.select("file_name")), contents_df.union(
        special_name_df
    )


def split_arrays(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` into ``elements``, dropping files that are not one complete JSON array."""
    return (
        evaluate_once(files_df, elements=parse_array("content"))
        .drop("content")
        .dropna()
    )


def explode_array_hits(arrays_df: DataFrame) -> DataFrame:
    """Explode parsed arrays into rows of ``file_name``, ``hit_id`` and the raw reading fields."""
    elements_df = arrays_df.select("file_name", explode("elements").alias("line"))
    return decode_hits(elements_df).select("file_name", "hit_id", *FIELDS)
