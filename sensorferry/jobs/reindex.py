"""Reindex dumps of arbitrary documents, unchanged, into indices derived from their file names."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, row_number, when

from sensorferry.errors import BadInputError
from sensorferry.jobs.reports import write_report
from sensorferry.operators.reindexing import (
    index_actions,
    route_by_filename,
    select_sendable_hits,
    find_undelivered_hits,
)
from sensorferry.schema import ARRIVAL_ORDER
from sensorferry.session import run_concurrently
from sensorferry.sinks.bulk import read_bulk, write_bulk
from sensorferry.sources.dumps import (
    LINE_ORDER,
    is_exported,
    scan_lines,
    compute_split_offsets,
    with_line_numbers,
)
from sensorferry.sources.envelopes import decode_documents
from sensorferry.storage.folders import materialize, staged, write_table


def reindex_dumps(
    spark: SparkSession,
    dump_folder: str,
    folder: str,
    strict: bool = False,
    keep_space: bool = False,
) -> dict:
    """Write bulk requests that reindex a dump folder. See :func:`reindex_lines` for details."""
    return reindex_lines(scan_lines(spark, dump_folder), folder, strict, keep_space)


def reindex_lines(
    lines: DataFrame, folder: str, strict: bool = False, keep_space: bool = False
) -> dict:
    """Write bulk requests, split by index, to ``<folder>/actions``.

    Lines without a body go to ``<folder>/quarantine``, and per-file counts to ``<folder>/files``.
    With ``strict``, such a line, or a blank one, fails the run before anything is written.
    Whitespace around a body is preserved for this library's exports, or for all input with
    ``keep_space``.
    """
    observation = Observation()

    def write_actions() -> int:
        routed = route_by_filename(with_line_numbers(hits).dropna(subset="body"))
        return write_bulk(
            index_actions(routed), f"{folder}/actions", split_by_index=True
        )

    def write_audit_tables() -> None:
        invalid = hits.dropna(subset="line").observe(
            observation, count("*").alias("set_aside")
        )
        invalid.select("file_name", "line", "reason").write.parquet(
            f"{folder}/quarantine"
        )
        counts = count("body").alias("documents"), count("line").alias("set_aside")
        hits.groupBy("file_name").agg(*counts).write.parquet(f"{folder}/files")

    with _parse_and_stage_lines(lines, is_exported() | lit(keep_space), strict) as hits:
        sent, _ = run_concurrently(
            lines.sparkSession, write_actions, write_audit_tables
        )
    return write_report(lines.sparkSession, folder, sent=sent, **observation.get)


def restore_dump_folders(
    spark: SparkSession,
    dump_folders: Mapping[str, str],
    folder: str,
    strict: bool = False,
) -> DataFrame:
    """Reindex named backup folders, all or nothing per file, and return a per-file summary.

    A file with a malformed or blank line is skipped; with ``strict`` it fails the run before
    anything is written. Requests go to ``<folder>/actions``. The returned table,
    ``<folder>/files``, computes its sent counts from the written requests.
    """
    with ExitStack() as stack:
        decoded = {
            name: stack.enter_context(
                _parse_and_stage_lines(scan_lines(spark, path), False, strict)
            )
            for name, path in dump_folders.items()
        }
        summaries = [
            _restore(hits, f"{folder}/actions/{i}").select(
                lit(name).alias("folder"), "*"
            )
            for i, (name, hits) in enumerate(decoded.items())
        ]
        return write_table(reduce(DataFrame.union, summaries), f"{folder}/files")


def resume_reindex(dump: DataFrame, copies: DataFrame, folder: str) -> DataFrame:
    """Resume an aborted reindex by writing requests for undelivered hits to ``<folder>/actions``.

    The returned table, ``<folder>/remaining``, lists those hits.
    """
    remaining = write_table(
        find_undelivered_hits(select_sendable_hits(dump), copies), f"{folder}/remaining"
    )
    sent = write_bulk(
        index_actions(remaining), f"{folder}/actions", split_by_index=True
    )
    write_report(dump.sparkSession, folder, sent=sent)
    return remaining


@contextmanager
def _parse_and_stage_lines(
    lines: DataFrame, keep_space: Column | bool, strict: bool
) -> Iterator[DataFrame]:
    """Parse lines once and stage them in the shared folder. Only malformed rows keep ``line``."""
    decoded = decode_documents(lines, keep_space).withColumnRenamed("fault", "reason")
    bad_line = when(col("reason") != "blank", col("line")).alias("line")
    with staged(
        decoded.select(*LINE_ORDER, "body", bad_line, "reason"), "hits"
    ) as hits:
        if strict:
            _raise_on_bad_input(hits)
        yield hits


def _raise_on_bad_input(hits: DataFrame) -> None:
    bad_row = (
        with_line_numbers(hits).dropna(subset="reason").orderBy(*ARRIVAL_ORDER).first()
    )
    if bad_row is not None:
        raise BadInputError(
            f"{bad_row.reason} in line {bad_row.line_no} of {bad_row.file_name}"
        )


def _split_offsets_with_counts(hits: DataFrame) -> DataFrame:
    """Compute each split's offset and its file-level counts in a single pass over the lines."""
    bad_row_position = when(col("reason").isNotNull(), col("row"))
    splits = compute_split_offsets(
        hits, damaged=count("reason"), damaged_row=F.min(bad_row_position)
    )
    file_window = Window.partitionBy("file_name")
    return splits.select(
        "*",
        row_number().over(file_window.orderBy("part", "block")).alias("split_no"),
        F.sum("lines").over(file_window).alias("line_count"),
        F.sum("damaged").over(file_window).alias("damaged_lines"),
        F.min(col("damaged_row") + col("offset"))
        .over(file_window)
        .alias("first_damaged"),
    )


def _restore(hits: DataFrame, actions_folder: str) -> DataFrame:
    splits = materialize(_split_offsets_with_counts(hits), "restored-splits")
    valid_hits = with_line_numbers(hits, splits.filter(col("damaged_lines") == 0))
    write_bulk(
        index_actions(route_by_filename(valid_hits)),
        actions_folder,
        split_by_index=True,
    )

    first_splits = splits.filter(col("split_no") == 1)
    files = first_splits.select(
        "file_name", "line_count", "damaged_lines", "first_damaged"
    )
    actions_by_index = read_bulk(hits.sparkSession, actions_folder).groupBy(
        "target_index"
    )
    sent_bytes = F.sum(octet_length("body")).alias("sent_bytes")
    sent_stats = actions_by_index.agg(count("*").alias("sent"), sent_bytes)
    summary = (
        route_by_filename(files)
        .join(sent_stats, "target_index", "left")
        .drop("target_index")
    )
    return summary.fillna(0, ["sent", "sent_bytes"])
