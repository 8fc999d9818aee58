"""Clean sensor hits and merge them into a keyed table.

Each load is a single table commit that also records the rejected rows. Loads are atomic and
idempotent: a failed load changes nothing, and a rerun leaves readings and rejects unchanged.

The input is read and parsed once. Hits without a key are filtered out at the scan, and the rest are
merged into a staging table, from which the rejects, the periods to rewrite and the new rows are
all derived.
"""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, when
from pyspark.sql.types import StructType

from sensorferry.errors import BadInputError
from sensorferry.functions.columns import alias_columns
from sensorferry.operators.cleaning import (
    with_reject_reason,
    cast_fields,
    exclude_dropped_hits,
)
from sensorferry.operators.merging import first_non_null_aggregates, upsert_fill_nulls
from sensorferry.schema import (
    ARRIVAL_ORDER,
    FIELDS,
    LONG,
    TEXT,
    TIME_FIRST_KEY,
    build_schema,
)
from sensorferry.session import run_concurrently
from sensorferry.sources.dumps import LINE_ORDER, scan_lines
from sensorferry.sources.envelopes import decode_hits
from sensorferry.storage.folders import materialize, staged, write_table
from sensorferry.storage.keyed_table import KeyedTable

# A rejected row has a line_no if it came from a table of hits, or the raw line if from a file.
REJECT = build_schema(
    file_name=TEXT,
    line_no=LONG,
    line=TEXT,
    reason=TEXT,
    hit_index=TEXT,
    hit_id=TEXT,
    **dict.fromkeys(FIELDS, TEXT),
)
FINISHED_FILE = build_schema(file_name=TEXT, hits=LONG)


def load_hits(
    hits: DataFrame,
    table_location: str,
    strict: bool = False,
    zero_is_missing: bool = True,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> KeyedTable:
    """Merge decoded hits into the table, creating it if it does not exist.

    With ``strict``, a malformed timestamp fails the run before the table is modified.
    """
    table = KeyedTable.for_writing(hits.sparkSession, table_location)
    with staged(
        merge_hits_with_rejects(hits, order, zero_is_missing), "load"
    ) as outcomes:
        if strict:
            _raise_on_bad_input(outcomes)
        table.journal.commit("load", partial(_merge_outcomes, table, outcomes))
    return table


def load_dump_folder(
    spark: SparkSession,
    dump_folder: str,
    table_location: str,
    strict: bool = False,
    zero_is_missing: bool = True,
    allow: Collection[str] | None = None,
    deny: Collection[str] = (),
) -> KeyedTable:
    """Merge the selected files of a dump folder into the table, creating it if it does not exist.

    With ``strict``, a malformed line or timestamp fails the run before the table is modified.
    """
    hits = decode_hits(scan_lines(spark, dump_folder, allow, deny))
    return load_hits(hits, table_location, strict, zero_is_missing, LINE_ORDER)


def merge_hits_with_rejects(
    hits: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, zero_is_missing: bool = True
) -> DataFrame:
    """Deduplicate hits into one row per reading and one row per rejected hit.

    Rejected rows carry a ``reject`` struct and their occurrence count in ``copies``. Valid and
    rejected hits share one aggregation, so only one scan and one shuffle are needed.
    """
    validated = with_reject_reason(exclude_dropped_hits(hits))
    payload = struct(*(name for name in REJECT.names if name in validated.columns))
    flagged = validated.withColumn("reject", when(col("reason").isNotNull(), payload))
    typed = cast_fields(flagged, zero_is_missing).withColumn("arrival", struct(*order))
    aggregates = first_non_null_aggregates(col("arrival")) | {"copies": F.count("*")}
    return typed.groupBy(*TIME_FIRST_KEY, "reject").agg(*alias_columns(aggregates))


def load_hits_by_file(
    hits: DataFrame,
    table_location: str,
    files_per_commit: int,
    max_commits: int | None = None,
    zero_is_missing: bool = True,
) -> KeyedTable:
    """Merge a large dump in batches of files, in name order, skipping files already merged.

    Each commit records its files together with their rows, so a run that was interrupted or reached
    ``max_commits`` resumes when rerun. Every commit rewrites the periods that it touches, so
    a few large commits are cheaper than many small ones.
    """
    table = KeyedTable.for_writing(hits.sparkSession, table_location)
    files = materialize(
        hits.groupBy("file_name").agg(F.count("*").alias("hits")), "dump-files"
    )

    def merge_files(next_files: DataFrame, folder: str) -> dict:
        batch_files = write_table(next_files, f"{folder}/files")
        first_file, last_file = batch_files.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        if first_file is None:
            raise ValueError(
                "every hit needs a file_name, and every commit at least one file"
            )
        # The range predicate can be pushed down, so the scan skips rows from other files.
        in_range = hits.filter(col("file_name").between(first_file, last_file))
        batch = in_range.join(batch_files, "file_name", "left_semi")
        with staged(
            merge_hits_with_rejects(batch, ARRIVAL_ORDER, zero_is_missing), "load"
        ) as outcomes:
            return _merge_outcomes(table, outcomes, folder)

    for _ in islice(count(), max_commits):
        pending = files.join(finished_files(table), "file_name", "left_anti")
        if pending.isEmpty():
            break
        next_files = pending.orderBy("file_name").limit(files_per_commit)
        table.journal.commit("load", partial(merge_files, next_files))
    return table


def upsert_table(readings: DataFrame, table_location: str) -> DataFrame:
    """Upsert keyed readings into the table and return the rewritten rows with their ``outcome``."""
    table = KeyedTable.for_writing(readings.sparkSession, table_location)
    table.journal.commit(
        "upsert", lambda folder: table.merge(folder, readings, upsert_fill_nulls)
    )
    return table.last_written(outcome=TEXT)


def rejects(table: KeyedTable) -> DataFrame:
    """Return the rejected rows from all loads into the table, each with its file and reason.

    A row appears once per occurrence in its file, regardless of how often the file was loaded.
    """
    recorded = table.journal.read(
        "rejects", StructType([*REJECT, *build_schema(copies=LONG)])
    )
    distinct = (
        recorded.fillna(1, "copies")
        .groupBy(*REJECT.names)
        .agg(F.max("copies").alias("n"))
    )
    return distinct.withColumn("n", explode(sequence(lit(1), "n"))).drop("n")


def finished_files(table: KeyedTable) -> DataFrame:
    """Return the files that :func:`load_hits_by_file` has merged into the table."""
    return table.journal.read("files", FINISHED_FILE)


def _select_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("reject.reason").isNotNull()).select(
        "reject.*", "copies"
    )


def _raise_on_bad_input(outcomes: DataFrame) -> None:
    bad_row = _select_rejects(outcomes).first()
    if bad_row is not None:
        raise BadInputError(f"{bad_row['reason']} in {bad_row['file_name']}: {bad_row}")


def _merge_outcomes(table: KeyedTable, outcomes: DataFrame, folder: str) -> dict:
    readings = outcomes.filter(col("reject.reason").isNull()).select(*FIELDS)
    merge_fn = upsert_fill_nulls if table.exists() else lambda _, incoming: incoming
    commit_metadata, _ = run_concurrently(
        table.spark,
        lambda: table.merge(folder, readings, merge_fn),
        lambda: _select_rejects(outcomes).write.parquet(f"{folder}/rejects"),
    )
    return commit_metadata
