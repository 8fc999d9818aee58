"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sensorferry.storage.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``component``, identified by a member node.

    In each iteration every node merges into the neighbour with the lowest hash. This removes a
    constant fraction of the nodes regardless of topology, so a chain of n nodes takes about log n
    iterations, each smaller than the last. Both sides of every join are materialized, which lets
    adaptive query execution split the skewed partitions of high-degree nodes. Nodes with only a
    self-loop are omitted.
    """
    edges = _deduplicate_edges(edges)
    merges = []
    while not edges.isEmpty():
        merges.append(
            materialize(
                _select_merge_targets(edges, seed=len(merges)), "component-merges"
            )
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )

    if not merges:
        return edges.toDF("node", "component")
    components = merges.pop()
    while merges:
        components = _relabel(merges.pop(), "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    normalized = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(normalized.distinct(), "component-links")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_nodes).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["node"].alias("component"))


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(col_name, "label"), col_name, "left")
    return joined.withColumn(col_name, coalesce("label", col_name)).select(*df.columns)
