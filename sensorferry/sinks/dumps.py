"""Writer for the dump folders read by :mod:`sensorferry.sources.dumps`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, rtrim, struct, to_json

from sensorferry.functions.columns import alias_columns
from sensorferry.functions.file_names import folder_name
from sensorferry.functions.json_text import to_single_line
from sensorferry.sources.dumps import PARTS_COLUMN, SOURCE_FIELD_PREFIX


def format_envelope_line(
    index: Column, hit_id: Column, body: Column, **extra_fields: Column
) -> Column:
    """Build one dump line. ``body`` is JSON text and is appended last, without re-serializing."""
    metadata = struct(*alias_columns({"_index": index, "_id": hit_id, **extra_fields}))
    prefix = rtrim(to_json(metadata, {"ignoreNullFields": "false"}), lit("}"))
    return concat(prefix, lit(SOURCE_FIELD_PREFIX), to_single_line(body), lit("}"))


def write_dumps(lines_df: DataFrame, folder: str) -> None:
    """Write each ``line`` to the dump given by ``file_name``, which is named after its index.

    No shuffle is needed: every task writes its own part file for each dump, so the write stays
    parallel even when one index holds most of the documents.
    """
    output_df = lines_df.select(folder_name("file_name").alias(PARTS_COLUMN), "line")
    output_df.write.partitionBy(PARTS_COLUMN).text(folder)
