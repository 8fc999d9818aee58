"""Reader for dump folders: NDJSON with one ``{_index, _id, _source}`` envelope per line.

A dump is either a single ``<name>.json`` file from an export tool, or a ``dump=<name>.json`` folder
of numbered part files from :mod:`sensorferry.sinks.dumps`. One scan reads both layouts, treats all
file names literally, and splits large files across tasks.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    from_json,
    get_json_object,
    instr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    split_part,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from sensorferry.functions.columns import evaluate_once, alias_columns
from sensorferry.functions.file_names import (
    DUMP_SUFFIX,
    dump_name,
    is_truncated,
    is_dump,
    unescape_name,
)
from sensorferry.schema import TEXT, build_schema
from sensorferry.sources.envelopes import decode_documents, unwrap_source
from sensorferry.sources.odd_names import is_special_name, scan_special_name_lines
from sensorferry.storage.folders import qualified_uri

PARTS_COLUMN = "dump"
SOURCE_FIELD_PREFIX = ',"_source":'
TEXT_FILE_SCHEMA = build_schema(value=TEXT)
SCAN_OPTIONS = {"recursiveFileLookup": "true"}

# Text scans have no line numbers, but sorting by these two columns gives the same order.
LINE_ORDER = ["file_name", "position"]

_NO_PART = -1
_SPLIT_KEY = ["file_name", "part", "block"]


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the URL-encoded path of each row's source file, relative to ``folder``.

    Filtering on this column prunes files without opening them.
    """
    return substr(
        "_metadata.file_path", lit(len(qualified_uri(spark, folder).rstrip("/")) + 2)
    )


def decode_file_name(path: Column) -> Column:
    """Decode the URL-encoded path of a single-file dump into its literal name."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def select_file_lines(
    text_df: DataFrame,
    special_name_df: DataFrame | None,
    folder: str,
    file_filter: Callable[[Column], Column] = is_dump,
) -> DataFrame:
    """Select ``file_name``, ``split`` and ``line`` from batch or streaming scans of ``folder``."""
    path = relative_file_path(text_df.sparkSession, folder)
    is_part = path.startswith(f"{PARTS_COLUMN}=") & path.contains("/")
    partition_value = substr(substring_index(path, "/", 1), lit(len(PARTS_COLUMN) + 2))
    # Names too long for a folder are truncated in the path, so recover them from each line's index.
    has_truncated_name = is_part & is_truncated(partition_value)
    name_from_path = when(is_part, unescape_name(partition_value)).otherwise(
        decode_file_name(path)
    )
    name_from_index = dump_name(
        get_json_object(_extract_envelope_metadata(col("value")), "$._index")
    )
    part_number = split_part("_metadata.file_name", lit("-"), lit(2)).try_cast("int")

    pruned_df = text_df.filter(
        has_truncated_name
        | (file_filter(name_from_path) & (is_part | ~is_special_name(name_from_path)))
    )
    lines_df = pruned_df.filter(
        ~has_truncated_name | file_filter(name_from_index)
    ).select(
        when(has_truncated_name, name_from_index)
        .otherwise(name_from_path)
        .alias("file_name"),
        when(is_part, part_number).otherwise(_NO_PART).alias("part"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    if special_name_df is not None:
        lines_df = lines_df.unionByName(
            special_name_df.withColumn("part", lit(_NO_PART))
        )
    return lines_df.select("file_name", struct("part", "block").alias("split"), "line")


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Replace ``split`` with ``position``, a per-file sort key. Must run before any shuffle."""
    position = struct(
        "split.part", "split.block", monotonically_increasing_id().alias("row")
    )
    return lines_df.select("file_name", position.alias("position"), "line")


def compute_split_offsets(lines_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the ``lines`` count, ``offset`` and any extra ``aggregates`` for each file split.

    ``lines_df`` must be materialized and contain complete files. Adding ``offset`` to a position's
    ``row`` gives the line number. Only one row per split is sorted to compute the cumulative line
    count. Unnumbered part files are excluded.
    """
    agg_exprs = {"lines": count("*"), "last_row": F.max("row")} | aggregates
    split_stats_df = (
        lines_df.select("*", "position.*")
        .groupBy(*_SPLIT_KEY)
        .agg(*alias_columns(agg_exprs))
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("part", "block")
    )
    offsets_df = split_stats_df.withColumn("offset", cumulative_lines - col("last_row"))
    return offsets_df.drop("last_row").dropna(subset=_SPLIT_KEY)


def with_line_numbers(
    lines_df: DataFrame, splits_df: DataFrame | None = None
) -> DataFrame:
    """Replace ``position`` with a 1-based ``line_no`` in a materialized table of complete files.

    Pass a subset of :func:`compute_split_offsets` rows as ``splits_df`` to keep only those splits.
    """
    flattened_df = lines_df.select("*", "position.*").drop("position")
    offsets_df = (
        compute_split_offsets(lines_df) if splits_df is None else splits_df
    ).select(*_SPLIT_KEY, "offset")
    numbered_df = flattened_df.join(offsets_df, _SPLIT_KEY).withColumn(
        "line_no", col("row") + col("offset")
    )
    return numbered_df.drop("part", "block", "row", "offset")


def scan_lines(
    spark: SparkSession,
    folder: str,
    allow: Collection[str] | None = None,
    deny: Collection[str] = (),
) -> DataFrame:
    """Read ``file_name``, ``position`` and ``line`` for every line of the selected dump files."""
    file_filter = partial(is_dump, allow=allow, deny=deny)
    text_df = spark.read.schema(TEXT_FILE_SCHEMA).options(**SCAN_OPTIONS).text(folder)
    special_name_df = scan_special_name_lines(spark, folder, file_filter("file_name"))
    return with_positions(
        select_file_lines(text_df, special_name_df, folder, file_filter)
    )


def is_blank(line_col: str) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return col(line_col).rlike(r"^[ \t]*+\z")


def is_exported() -> Column:
    """Return whether a line comes from one of this library's exports, which add no whitespace."""
    return col("position.part") != _NO_PART


def scan_documents(
    spark: SparkSession,
    folder: str,
    allow: Collection[str] | None = None,
    deny: Collection[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read ``file_name``, ``hit_index``, ``hit_id`` and ``body`` from the selected dump files.

    Invalid lines, exactly those reported by :func:`bad_lines`, are skipped. With ``strict``,
    reading one fails the scan instead.
    """
    decoded_df = decode_documents(scan_lines(spark, folder, allow, deny), is_exported())
    error_expr = raise_error(concat_ws(" ", "fault", lit("line in"), "file_name"))
    is_valid = when(col("fault").isNull(), True).otherwise(
        error_expr if strict else False
    )
    return decoded_df.filter(is_valid).select(
        "file_name", "hit_index", "hit_id", "body"
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line`` and ``reason`` for every line that is not a valid hit."""
    invalid_df = decode_documents(lines_df).dropna(subset="fault")
    return invalid_df.select("file_name", "line", col("fault").alias("reason"))


def exported_documents(
    spark: SparkSession, folder: str, notes: Sequence[str] = ()
) -> DataFrame:
    """Read a folder exported by this library, with the extra envelope fields named in ``notes``.

    The other columns match :func:`scan_documents`. Exported lines are known to be valid and to end
    with the body, so it is extracted as a substring without parsing.
    """
    path = relative_file_path(spark, folder)
    line = col("value")
    text_df = spark.read.schema(TEXT_FILE_SCHEMA).options(**SCAN_OPTIONS).text(folder)
    lines_df = text_df.filter(substring_index(path, "/", 1).endswith(DUMP_SUFFIX))
    remainder = substr(
        line, instr(line, SOURCE_FIELD_PREFIX) + len(SOURCE_FIELD_PREFIX)
    )
    metadata = from_json(
        _extract_envelope_metadata(line),
        build_schema(**dict.fromkeys(["_index", "_id", *notes], TEXT)),
    )
    return evaluate_once(lines_df, labels=metadata).select(
        dump_name("labels._index").alias("file_name"),
        col("labels._index").alias("hit_index"),
        col("labels._id").alias("hit_id"),
        left(remainder, length(remainder) - 1).alias("body"),
        *(f"labels.{field}" for field in notes),
    )


def read_exported_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw sensor hits from a folder exported by this library."""
    return unwrap_source(exported_documents(spark, folder))


def _extract_envelope_metadata(exported_line: Column) -> Column:
    """Return the envelope JSON without its ``_source`` field."""
    return concat(substring_index(exported_line, SOURCE_FIELD_PREFIX, 1), lit("}"))
