"""Connected components, labelled by their smallest node (based on Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from sensorferry.storage.folders import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node's smallest reachable ``root``, given edges from ``node`` to a smaller one.

    Each iteration reconnects a node's other roots to its smallest root, then points every edge at
    its root's root (pointer jumping). Nearly star-shaped graphs, as produced by local clustering,
    converge in one or two iterations; chains need a logarithmic number. The smallest node of each
    component is omitted from the result.
    """
    edges_df = edges_df.select("node", "root").filter(col("root") < col("node"))
    while True:
        min_root = F.min("root").alias("low")
        max_root = F.max("root").alias("high")
        root_bounds_df = materialize(
            edges_df.groupBy("node").agg(min_root, max_root), "component-roots"
        )
        grandparents_df = root_bounds_df.select(
            col("node").alias("low"), col("low").alias("lower")
        )
        pointers_df = materialize(
            root_bounds_df.join(grandparents_df, "low", "left"), "component-steps"
        )
        if pointers_df.filter(
            (col("low") != col("high")) | col("lower").isNotNull()
        ).isEmpty():
            return pointers_df.select("node", col("low").alias("root"))

        source_node = when(col("root") == col("low"), col("node")).otherwise(
            col("root")
        )
        updated_edges_df = edges_df.join(pointers_df, "node").select(
            source_node.alias("node"), coalesce("lower", "low").alias("root")
        )
        edges_df = materialize(updated_edges_df.distinct(), "component-links")
