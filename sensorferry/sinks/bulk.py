"""Read and write bulk request files.

Each action has an ``op_type``, a ``target_index`` and a ``doc_id``; the ID makes resending the
files idempotent. Action DataFrames also have a ``body`` column, except for deletes. Actions are
written in the bulk API format: a metadata line followed by an optional body line.
Requests are separated by a blank line, so a file can hold an entire partition while individual
requests stay small.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    get,
    get_json_object,
    inline,
    instr,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from sensorferry.functions.file_names import folder_name
from sensorferry.settings import REQUEST_SIZE
from sensorferry.sources.dumps import SCAN_OPTIONS, TEXT_FILE_SCHEMA
from sensorferry.storage.journal import Journal

_IDS_PER_TASK = 2**33


def write_bulk(
    actions_df: DataFrame,
    output_dir: str,
    split_by_index: bool = False,
    request_size: int = REQUEST_SIZE,
) -> int:
    """Write the actions to a new directory without a shuffle, and return the action count."""
    metadata = struct(col("target_index").alias("_index"), col("doc_id").alias("_id"))
    body_columns = ["body"] if "body" in actions_df.columns else []
    action_text = concat_ws(
        "\n", to_json(create_map("op_type", metadata)), *body_columns
    )
    partition_columns = (
        [folder_name("target_index").alias("index")] if split_by_index else []
    )

    observation = Observation()
    output_df = actions_df.select(*partition_columns, action_text.alias("text"))
    if split_by_index:
        output_df = output_df.sortWithinPartitions("index")
    row_in_partition = monotonically_increasing_id() % _IDS_PER_TASK
    ends_request = row_in_partition % request_size == request_size - 1
    output_df = output_df.withColumn(
        "text", concat("text", when(ends_request, "\n").otherwise(""))
    )
    output_df = output_df.observe(observation, count("*").alias("actions"))
    output_df.write.partitionBy(output_df.columns[:-1]).text(output_dir)
    return observation.get["actions"]


def read_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a job's output as one row per bulk request, with a ``lines`` array column.

    For jobs that commit their output, such as migrations and streams, only committed requests are read.
    """
    journal = Journal(spark, output_dir)
    paths = journal.outputs("actions") if journal.was_started() else [output_dir]
    reader = spark.read.schema(TEXT_FILE_SCHEMA).options(**SCAN_OPTIONS)
    requests_df = reader.text(paths, lineSep="\n\n", pathGlobFilter="*.txt")
    return requests_df.select(array_remove(split("value", "\n"), "").alias("lines"))


def read_bulk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Parse a job's output into actions: ``op_type``, ``target_index``, ``doc_id`` and ``body``."""
    has_bodies = ~get("lines", 0).startswith('{"delete"')
    action_offsets = sequence(
        lit(0), size("lines") - 1, when(has_bodies, 2).otherwise(1)
    )

    def extract_action(offset: Column) -> Column:
        body = when(has_bodies, get("lines", offset + 1))
        return struct(get("lines", offset).alias("command"), body.alias("body"))

    op_type = substr(substring_index("command", '"', 2), lit(len('{"') + 1))
    metadata = substr("command", instr("command", ":") + 1)
    actions_df = read_requests(spark, output_dir).select(
        inline(transform(action_offsets, extract_action))
    )
    return actions_df.select(
        op_type.alias("op_type"),
        get_json_object(metadata, "$._index").alias("target_index"),
        get_json_object(metadata, "$._id").alias("doc_id"),
        "body",
    )
