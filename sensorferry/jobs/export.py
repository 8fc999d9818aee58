"""Export indices to newline-delimited JSON without modifying the documents."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when

from sensorferry.functions.columns import evaluate_once
from sensorferry.functions.file_names import dump_name
from sensorferry.functions.json_text import is_object
from sensorferry.jobs.reports import write_report
from sensorferry.operators.exporting import (
    filter_documents_since,
    filter_by_index_pattern,
)
from sensorferry.sinks.dumps import format_envelope_line, write_dumps

# Invalid documents are quarantined under a file name that readers will not treat as a dump.
QUARANTINE_FILE = "set-aside.txt"


def export_indices(
    documents_df: DataFrame,
    pattern: str,
    output_dir: str,
    since: datetime | None = None,
) -> dict:
    """Write one dump per index matching ``pattern``, in full or incrementally from ``since`` (UTC).

    ``documents_df`` comes from a table or a cluster. Bodies that are not JSON objects are quarantined.
    """
    matched_df = filter_by_index_pattern(documents_df, pattern)
    if since is None:
        validated_df = evaluate_once(matched_df, sound=is_object("body"))
    else:
        validated_df = filter_documents_since(matched_df, since).withColumn(
            "sound", lit(True)
        )

    is_valid = col("sound")
    observation = Observation()
    envelope_line = format_envelope_line(col("hit_index"), col("hit_id"), col("body"))
    quarantine_line = to_json(struct("hit_index", "hit_id", "body"))
    observed_df = validated_df.observe(
        observation,
        count_if(is_valid).alias("exported"),
        count_if(~is_valid).alias("set_aside"),
    )
    lines_df = observed_df.select(
        when(is_valid, dump_name("hit_index"))
        .otherwise(QUARANTINE_FILE)
        .alias("file_name"),
        when(is_valid, envelope_line).otherwise(quarantine_line).alias("line"),
    )
    write_dumps(lines_df, output_dir)
    return write_report(documents_df.sparkSession, output_dir, **observation.get)
