"""File-level audits of dumps: sizes, pairwise overlap and which files are redundant."""

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from sensorferry.functions.file_names import is_dump
from sensorferry.functions.tasks import map_rows
from sensorferry.operators.cleaning import clean_hits
from sensorferry.operators.components import connected_components
from sensorferry.operators.ordered import SLICE, running_totals
from sensorferry.schema import TIME_FIRST_KEY
from sensorferry.sources.dumps import is_blank
from sensorferry.storage.folders import materialize

_FILES_PER_SHARE = 64
# Maximum number of (file, file set) pairs in a group of files that is solved in a single task.
_HOLDINGS_PER_TASK = 200_000


def count_per_file(lines: DataFrame) -> DataFrame:
    """Count lines, blank lines and bytes per file, including files that are not read as dumps."""
    counts = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_blank("line")).alias("blank_lines"),
        F.sum(octet_length("line").cast("long") + 1).alias("byte_count"),
    )
    return counts.withColumn("is_dump", is_dump("file_name"))


def _count_keys_by_file_set(hits: DataFrame) -> DataFrame:
    """Count reading ``keys`` by the sorted set of ``files`` that contain them.

    Readings found in the same files are interchangeable here, so downstream work scales with the
    number of files rather than the number of readings.
    """
    file_set = sort_array(collect_set("file_name")).alias("files")
    readings = clean_hits(hits).groupBy(*TIME_FIRST_KEY).agg(file_set)
    file_sets = readings.groupBy("files").agg(count("*").alias("keys"))
    return materialize(
        file_sets.withColumn("set_id", monotonically_increasing_id()), "holders"
    )


def _explode_file_sets(file_sets: DataFrame) -> DataFrame:
    return file_sets.select("set_id", "keys", explode("files").alias("file_name"))


def _keys_per_file(file_sets: DataFrame) -> DataFrame:
    return _explode_file_sets(file_sets).groupBy("file_name").sum("keys")


def dump_overlap(hits: DataFrame) -> DataFrame:
    """Compute shared key count, Jaccard similarity and containment per pair of overlapping files.

    Only overlapping pairs are generated. The number of pairs is quadratic in the number of files
    that contain a reading, so large file sets are split into chunks across tasks.
    """
    file_sets = _count_keys_by_file_set(hits)
    chunk_starts = sequence(lit(1), size("files"), lit(_FILES_PER_SHARE))
    chunks = file_sets.withColumn("start", explode(chunk_starts)).repartition(
        "set_id", "start"
    )
    chunk_files = F.slice("files", "start", _FILES_PER_SHARE)
    exploded = chunks.select("*", posexplode(chunk_files).alias("place", "file_a"))
    later_files = F.slice("files", col("start") + col("place") + 1, size("files"))
    pairs = exploded.select("file_a", explode(later_files).alias("file_b"), "keys")
    overlaps = pairs.groupBy("file_a", "file_b").agg(F.sum("keys").alias("shared_keys"))

    key_counts = _keys_per_file(file_sets)
    joined = overlaps.join(key_counts.toDF("file_a", "keys_a"), "file_a")
    joined = joined.join(key_counts.toDF("file_b", "keys_b"), "file_b")
    keys_a = col("keys_a")
    keys_b = col("keys_b")
    shared_keys = col("shared_keys")
    return joined.select(
        "file_a",
        "file_b",
        keys_a,
        keys_b,
        shared_keys,
        (shared_keys / (keys_a + keys_b - shared_keys)).alias("jaccard"),
        (shared_keys / least(keys_a, keys_b)).alias("containment"),
    )


def choose_dumps_to_keep(hits: DataFrame) -> DataFrame:
    """Select files that cover all readings using greedy set cover, breaking ties by file name.

    Selecting a file only affects the gain (uncovered readings) of files that overlap it, so each
    connected component is solved independently, using file sets rather than readings. Gains never
    increase within a component, so sorting all selections by gain gives the global greedy order.

    A small component is solved in a single task. For larger ones, files are selected in
    distributed passes and the remainder is split into components again, until it all fits one task.
    """
    file_sets = _count_keys_by_file_set(hits)
    selections = []
    while _explode_file_sets(file_sets).count() > _HOLDINGS_PER_TASK:
        holdings = materialize(_explode_with_file_groups(file_sets), "holdings")
        group_sizes = holdings.groupBy("group").count()
        large_groups = materialize(
            group_sizes.filter(col("count") > _HOLDINGS_PER_TASK), "large-groups"
        )
        selections.append(
            _greedy_cover_by_partition(holdings.join(large_groups, "group", "anti"))
        )
        holdings = holdings.join(large_groups, "group", "semi")
        best_files = materialize(_locally_best_files(holdings), "unbeaten-files")
        selections = [
            materialize(reduce(DataFrame.union, selections, best_files), "cover-picks")
        ]

        covered = holdings.join(best_files, "file_name", "semi").select("set_id")
        uncovered = holdings.join(covered, "set_id", "anti")
        file_sets = materialize(file_sets.join(uncovered, "set_id", "semi"), "holders")
    last_selection = _greedy_cover_by_partition(
        _explode_file_sets(file_sets).withColumn("group", lit(""))
    )
    return _rank_picks(
        materialize(reduce(DataFrame.union, selections, last_selection), "cover-picks")
    )


def _explode_with_file_groups(file_sets: DataFrame) -> DataFrame:
    edges = file_sets.select(col("files")[0].alias("a"), explode("files").alias("b"))
    components = connected_components(edges).toDF("file_name", "group")
    holdings = _explode_file_sets(file_sets).join(components, "file_name", "left")
    return holdings.withColumn("group", coalesce("group", "file_name"))


def _locally_best_files(holdings: DataFrame) -> DataFrame:
    """Return files that outrank all they overlap. Greedy cover selects each before its gain drops."""
    gains = holdings.groupBy("file_name").agg(
        F.sum("keys").alias("new_keys"), count("*").alias("sets")
    )
    best_file = F.min(struct(-col("new_keys"), "file_name"))["file_name"].alias(
        "file_name"
    )
    sets_by_best_file = (
        holdings.join(gains, "file_name")
        .groupBy("set_id")
        .agg(best_file)
        .groupBy("file_name")
    )
    locally_best = gains.join(sets_by_best_file.count(), "file_name").filter(
        col("count") == col("sets")
    )
    return locally_best.select("file_name", "new_keys")


def _greedy_cover_by_partition(holdings: DataFrame) -> DataFrame:
    sorted_holdings = holdings.repartition("group").sortWithinPartitions(
        "group", "file_name"
    )
    return map_rows(
        sorted_holdings, _greedy_set_cover, "file_name string, new_keys long"
    )


def _greedy_set_cover(holdings: Iterator[dict]) -> Iterator[tuple[str, int]]:
    """Run lazy greedy set cover. Gains never increase, so the top heap entry is best unless stale."""
    for _, group in groupby(holdings, itemgetter("group")):
        sets_by_file = {
            file_name: {row["set_id"]: row["keys"] for row in rows}
            for file_name, rows in groupby(group, itemgetter("file_name"))
        }
        heap, covered = [
            (-sum(sets.values()), name) for name, sets in sets_by_file.items()
        ], set()
        heapify(heap)
        while heap:
            neg_cached_gain, name = heappop(heap)
            gain = sum(
                key_count
                for set_id, key_count in sets_by_file[name].items()
                if set_id not in covered
            )
            if gain == -neg_cached_gain:
                covered.update(sets_by_file[name])
                yield name, gain
            elif gain:
                heappush(heap, (-gain, name))


def _rank_picks(selected_files: DataFrame) -> DataFrame:
    # Log-scale bucketing: 16 slices per doubling of the gain keeps the slice count below 1,024.
    sliced = selected_files.withColumn(SLICE, -floor(log2("new_keys") * 16))
    increments = {"pick_no": lit(1), "covered_keys": col("new_keys")}
    totals = running_totals(sliced, [desc("new_keys"), "file_name"], increments)
    return totals.select("pick_no", "file_name", "new_keys", "covered_keys")
