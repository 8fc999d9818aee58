"""Candidate search in an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a few MinHash digits, and its sorted labels form a prefix trie. Two
texts with similarity s share a node at depth d with probability s ** d. The search starts at the
leaves and shortens the matched prefixes, one tree at a time, until pairs at the threshold reach
the target recall. It greedily picks the step with the fewest new candidates per gain in recall, so
trees whose shallow nodes are skewed by boilerplate keep their long prefixes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    substring,
    xxhash64,
)

from sensorferry.functions.tasks import map_rows, map_values
from sensorferry.llm.frames import broadcast_if_small
from sensorferry.llm.hashing import shingle_hashes
from sensorferry.storage.folders import materialize

_DIGIT_BYTES = 2
_SHINGLE_BATCH_SIZE = 512
_LABELS_PER_TRIE = 16_384


@dataclass(frozen=True)
class Forest:
    """An LSH forest with ``depth`` 16-bit digits per tree; the first ``min_depth`` must match."""

    trees: int = 32
    depth: int = 8
    min_depth: int = 4
    seed: int = 0

    def signature(self, text: Column, shingle_words: int) -> Column:
        """Compute a text's MinHash signature: its labels for all trees as one binary value."""

        def make_hasher() -> Callable[[str], bytes]:
            random_bits = np.random.PCG64(self.seed).random_raw(self.trees * self.depth)
            multipliers = random_bits.astype(np.uint32) | np.uint32(1)
            return lambda text: _min_hashes(
                shingle_hashes(text, shingle_words), multipliers
            )

        return map_values(text, make_hasher, "binary")

    def candidate_groups(
        self, texts: DataFrame, threshold: float, recall: float
    ) -> DataFrame:
        """Return the sorted ``groups`` for each ``digest`` whose ``signature`` shares a node.

        Texts that share a node share a group. Instead of generating pairs, each node is assigned to
        its leader's group, so texts that collide in many trees are still compared only once.
        """
        depths = self.prefix_depths(self._pairs_by_depth(texts), threshold, recall)
        starts = range(
            1, self.trees * self.depth * _DIGIT_BYTES, self.depth * _DIGIT_BYTES
        )
        prefixes = [
            xxhash64(lit(start), substring("signature", start, depth * _DIGIT_BYTES))
            for start, depth in zip(starts, depths)
        ]
        entries = texts.select("digest", explode(array(*prefixes)).alias("node"))
        nodes = entries.groupBy("node").agg(
            F.min(xxhash64("digest")).alias("leader"), F.count("*").alias("texts")
        )
        shared_nodes = materialize(
            nodes.filter(col("texts") > 1).drop("texts"), "forest-nodes"
        )
        by_digest = entries.join(broadcast_if_small(shared_nodes, 32), "node").groupBy(
            "digest"
        )
        leaders = materialize(
            by_digest.agg(collect_set("leader").alias("leaders")), "forest-leaders"
        )

        # A cluster can have several leaders. Map each to the smallest leader of any of its members.
        members = leaders.select(
            "digest", explode("leaders").alias("leader"), "leaders"
        )
        leader_groups = members.groupBy("leader").agg(
            F.min(array_min("leaders")).alias("group")
        )
        leader_groups = broadcast_if_small(
            materialize(leader_groups, "forest-groups"), 32
        )
        grouped = (
            members.drop("leaders").join(leader_groups, "leader").groupBy("digest")
        )
        return grouped.agg(sort_array(collect_set("group")).alias("groups"))

    def prefix_depths(
        self, pair_counts: np.ndarray, threshold: float, recall: float
    ) -> list[int]:
        """Choose each tree's prefix length from ``pair_counts``, indexed by tree and depth."""
        depths = [self.depth] * self.trees

        def marginal_cost(tree: int) -> float:
            depth = depths[tree]
            gain = math.log1p(-(threshold**depth)) - math.log1p(
                -(threshold ** (depth - 1))
            )
            return (
                pair_counts[tree, depth - 1] - pair_counts[tree, depth] + 0.5**depth
            ) / gain

        while math.prod(1 - threshold**depth for depth in depths) > 1 - recall:
            eligible_trees = [
                tree for tree, depth in enumerate(depths) if depth > self.min_depth
            ]
            if not eligible_trees:
                raise ValueError(
                    f"recall {recall} needs more trees or a smaller min_depth"
                )
            depths[min(eligible_trees, key=marginal_cost)] -= 1
        return depths

    def _pairs_by_depth(self, texts: DataFrame) -> np.ndarray:
        """Count the colliding pairs at each depth of each tree, using per-batch tries.

        Each text belongs to one batch. Texts are ordered by digest, which is effectively random, so
        the counts are proportional to those of the full forest.
        """

        def count_pairs(rows: Iterator[dict]) -> Iterator[tuple]:
            for batch in batched((row["signature"] for row in rows), _LABELS_PER_TRIE):
                labels = np.frombuffer(b"".join(batch), "<u2").reshape(
                    -1, self.trees, self.depth
                )
                for tree in range(self.trees):
                    for depth, count in enumerate(
                        _count_pairs_by_depth(labels[:, tree]), start=1
                    ):
                        yield tree, depth, count

        counts = map_rows(
            texts.select("signature"), count_pairs, "tree int, depth int, pairs long"
        )
        pair_counts = np.zeros((self.trees, self.depth + 1))
        for tree, depth, total in (
            counts.groupBy("tree", "depth").sum("pairs").collect()
        ):
            pair_counts[tree, depth] = total
        return pair_counts


def _min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
        np.minimum(minima, permuted.min(axis=0), out=minima)
    return minima.astype("<u2").tobytes()


def _count_pairs_by_depth(labels: np.ndarray) -> Iterator[int]:
    """Yield the number of pairs sharing a node (a run of sorted labels) at each depth."""
    trie = labels[np.lexsort(labels.T[::-1])]
    for branches in np.logical_or.accumulate(trie[1:] != trie[:-1], axis=1).T:
        sizes = np.diff(np.flatnonzero(branches), prepend=-1, append=len(branches))
        yield int((sizes * (sizes - 1)).sum()) // 2
