"""Exact Jaccard verification of candidate groups, without materializing a row per pair.

Each group is verified with a matrix product in a single task. Large groups are first reduced,
losslessly and in linear time, by finding the shingles that are unique to one text:

- A text with too many unique shingles cannot match any other. This prunes texts that only share a
  passage.
- Texts with the same shingle count and the same non-unique shingles are *equivalent* ("twins" in
  column names). They are equally similar to any other text, so only one representative is
  compared. This collapses texts generated from a template.

Groups that are still too large are split into blocks, and each pair of blocks (a tile) is assigned
to its own task. A tile returns at most one row per text.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sensorferry.functions.tasks import map_rows
from sensorferry.llm.frames import broadcast_if_small, shuffle_partitions
from sensorferry.llm.hashing import run_starts, shingle_hashes
from sensorferry.storage.folders import materialize

BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20

_COLUMNS_AT_ONCE = 2048
_MAX_EXTRA_CUTS = 4


def verify_groups(
    candidates: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compare the ``text`` of each ``node`` with all others in its ``groups``.

    Each output row has a matched ``node``, its ``root`` (the smallest node connected to it within
    one tile) and ``links`` (the total ``copies`` of its matches there). A pair that shares several
    groups is counted only in the first, so summing a node's ``links`` gives an exact total.
    """
    members = candidates.withColumn("group", explode("groups"))
    members = members.withColumn(
        "earlier_groups", F.filter("groups", lambda g: g < col("group"))
    )
    large_groups = _find_large_groups(members)
    if large_groups.isEmpty():
        return _compare_in_tiles(members, large_groups, threshold, shingle_words).drop(
            "group"
        )

    equivalents = _group_equivalent_members(
        members.join(large_groups, "group", "semi"), threshold, shingle_words
    )
    is_representative = col("node") == col("first")
    representatives = equivalents.filter(is_representative).select(
        "node", "group", col("all_copies").alias("copies")
    )
    reduced = members.join(large_groups, "group", "anti").unionByName(
        members.drop("copies").join(
            broadcast_if_small(representatives, 96), ["node", "group"]
        )
    )
    tile_links = _compare_in_tiles(
        reduced, _find_large_groups(reduced), threshold, shingle_words
    )
    tile_links = materialize(tile_links, "tile-links")

    link_totals = tile_links.groupBy(col("node").alias("first"), "group").sum("links")
    inherited_links = when(is_representative, 0).otherwise(zeroifnull("sum(links)"))
    member_links = equivalents.join(
        materialize(link_totals, "first-links"), ["first", "group"], "left"
    ).select("node", "first", (inherited_links + col("linked_twins")).alias("links"))
    return tile_links.drop("group").union(member_links.filter(col("links") > 0))


def _compare_in_tiles(
    members: DataFrame, large_groups: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    with_blocks = members.join(large_groups, "group", "left").withColumns(
        {
            "block": pmod(xxhash64("node"), num_blocks),
            "others": sequence(lit(0), num_blocks - 1),
        }
    )
    tiled = with_blocks.withColumn("other", explode("others")).select(
        array("group", least("block", "other"), greatest("block", "other")).alias(
            "tile"
        ),
        *("earlier_groups", "block", "node", "copies", "text"),
    )
    # Assign a group's tiles to consecutive partitions to avoid skew from hash collisions.
    num_partitions, (group, low, high) = shuffle_partitions(tiled), (
        col("tile")[i] for i in range(3)
    )
    partition_id = pmod(
        F.hash(group) + shiftright(high * (high + 1), 1) + low, lit(num_partitions)
    )
    partitioned = tiled.repartitionById(num_partitions, partition_id.cast("int"))
    node_type = members.schema["node"].dataType.simpleString()
    return map_rows(
        partitioned.sortWithinPartitions("tile", "node"),
        partial(_verify_tiles, threshold=threshold, shingle_words=shingle_words),
        f"node {node_type}, root {node_type}, links long, group long",
    )


def _find_large_groups(members: DataFrame) -> DataFrame:
    """Return each ``group`` that needs multiple ``blocks``, aiming for at least a tile per task."""
    num_texts = F.count("*")
    min_blocks = ceil(
        greatest(num_texts / BLOCK_TEXTS, F.sum(octet_length("text")) / BLOCK_BYTES)
    )
    blocks_for_parallelism = lit(math.isqrt(2 * shuffle_partitions(members)))
    target_blocks = greatest(
        min_blocks, least(blocks_for_parallelism, min_blocks * _MAX_EXTRA_CUTS)
    )
    block_counts = members.groupBy("group").agg(
        when(min_blocks > 1, least(target_blocks, num_texts)).alias("blocks")
    )
    return broadcast_if_small(
        materialize(block_counts.filter(col("blocks") > 1), "crowded-groups"), 32
    )


def _group_equivalent_members(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Prune members that cannot match, and group the rest into equivalence classes.

    Each member gets its class's representative (``first``) and total copy count (``all_copies``).
    ``linked_twins`` counts the copies of other class members that it matches in this group.
    """
    shared, size = col("shared"), col("size")
    eligible = _compute_shingle_profiles(members, shingle_words).filter(
        shared / size >= threshold
    )
    class_key = struct("group", "earlier_groups", "size", "shared", "checksum").alias(
        "kind"
    )
    keyed = materialize(
        members.join(eligible, "node").select("node", "copies", class_key), "twin-kinds"
    )
    class_aggs = F.min("node").alias("first"), F.sum("copies").alias("all_copies")
    classes = broadcast_if_small(
        materialize(keyed.groupBy("kind").agg(*class_aggs), "twin-sets"), 256
    )

    is_match = (shared / (2 * size - shared) >= threshold) & (
        F.size("earlier_groups") == 0
    )
    class_links = when(is_match, col("all_copies") - col("copies")).otherwise(0)
    equivalents = (
        keyed.join(classes, "kind")
        .select("*", "kind.*")
        .withColumn("linked_twins", class_links)
    )
    return equivalents.select("node", "group", "first", "all_copies", "linked_twins")


def _compute_shingle_profiles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return each node's shingle count (``size``), ``shared`` count and shared ``checksum``."""

    def extract_shingles(rows: Iterator[dict]) -> Iterator[tuple]:
        """Shingle each text, emitting shingles shared within a batch only once, as ``common``."""
        for batch in batched(rows, BLOCK_TEXTS):
            shingle_sets = [
                shingle_hashes(row["text"], shingle_words).view(np.int64)
                for row in batch
            ]
            hashes, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
            common = hashes[counts > 1]
            for row, shingles in zip(batch, shingle_sets):
                rare = shingles[counts[np.searchsorted(hashes, shingles)] == 1]
                yield row["node"], len(shingles), int(
                    np.bitwise_xor.reduce(shingles)
                ), rare, common
                common = []

    node_type = members.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, size long, checksum long, rare array<long>, common array<long>"
    texts = map_rows(
        members.select("node", "text").dropDuplicates(["node"]),
        extract_shingles,
        schema,
    )
    texts = materialize(
        texts.withColumn("owner", monotonically_increasing_id()), "crowd"
    )

    postings = texts.select(
        "owner", explode("rare").alias("hash"), lit(1).alias("texts")
    ).union(texts.select("owner", explode("common"), lit(2)))
    shingle_counts = postings.groupBy("hash").agg(
        F.min("owner").alias("owner"), F.sum("texts").alias("texts")
    )
    unique = shingle_counts.filter(col("texts") == 1).groupBy("owner")
    unique = unique.agg(
        F.count("*").alias("unique"), bit_xor("hash").alias("of_unique")
    )
    return texts.join(unique, "owner", "left").select(
        "node",
        "size",
        (col("size") - zeroifnull("unique")).alias("shared"),
        col("checksum").bitwiseXOR(zeroifnull("of_unique")).alias("checksum"),
    )


def _verify_tiles(
    rows: Iterator[dict], threshold: float, shingle_words: int
) -> Iterator[tuple]:
    for (group, low, high), tile in groupby(rows, itemgetter("tile")):
        tile_rows = list(tile)
        intersections = compute_intersection_sizes(
            [shingle_hashes(row["text"], shingle_words) for row in tile_rows]
        )
        sizes = intersections.diagonal()
        adjacency = (
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
        np.fill_diagonal(adjacency, False)
        if low != high:
            blocks = np.array([row["block"] for row in tile_rows])
            adjacency &= blocks[:, None] != blocks
        if not adjacency.any():
            continue
        if any(row["earlier_groups"] for row in tile_rows):
            adjacency &= (
                compute_intersection_sizes(
                    [np.array(row["earlier_groups"], np.int64) for row in tile_rows]
                )
                == 0
            )
        links = adjacency @ np.array([row["copies"] for row in tile_rows])
        for row, root, count in zip(
            tile_rows, _find_component_roots(adjacency), links.tolist()
        ):
            if count:
                yield row["node"], tile_rows[root]["node"], count, group


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. At least one set must be non-empty.

    Values that belong to exactly the same sets, such as the shingles of a common passage, are
    merged into one weighted column. This keeps the incidence matrix narrow for multiplication.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(value_set) for value_set in sets])[
        order
    ]
    is_run_start = run_starts(values[order])
    set_hashes = np.random.PCG64(0).random_raw(len(sets))
    membership_hashes = np.add.reduceat(
        set_hashes[set_ids], np.flatnonzero(is_run_start)
    )
    _, column_by_value, weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    columns = column_by_value[np.cumsum(is_run_start) - 1]

    intersections = np.zeros((len(sets), len(sets)))
    for offset in range(0, len(weights), _COLUMNS_AT_ONCE):
        chunk_weights = weights[offset : offset + _COLUMNS_AT_ONCE]
        in_chunk = (columns >= offset) & (columns < offset + len(chunk_weights))
        incidence = np.zeros((len(sets), len(chunk_weights)))
        incidence[set_ids[in_chunk], columns[in_chunk] - offset] = 1
        intersections += (incidence * chunk_weights) @ incidence.T
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
