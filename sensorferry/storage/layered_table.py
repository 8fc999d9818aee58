"""A log-structured Parquet table for streaming, with write cost proportional to batch size.

Each batch is written as a separate layer, and layers are merged on read. Size-tiered compaction
merges layers of similar size once enough have accumulated. This keeps both the layer count and
write amplification logarithmic, and a small batch never causes a large layer to be
rewritten.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from sensorferry.errors import MigrationError
from sensorferry.session import overridden
from sensorferry.storage.folders import list_names
from sensorferry.storage.journal import Journal

LAYERS_PER_TIER = 8

# Spark sorts by partition column unless a task may open more writers than the two it needs.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table at ``location``. ``combine`` must be commutative and associative.

    If ``combine`` returns one row per key, the key columns can be passed as ``key``.
    """

    spark: SparkSession
    location: str
    schema: StructType
    time_column: str
    combine: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        layers = self._layers()
        return (
            self._scan(layers)
            if len(layers) < 2
            else self.combine(self._scan_by_key(layers))
        )

    def append(
        self, batch_df: DataFrame, folder: str, aside: Column | None = None
    ) -> dict:
        """Write a batch to the commit directory ``folder`` and return the commit metadata.

        Merged rows that match ``aside`` are excluded from the table. They are written to separate
        files in the same pass and can be read with :meth:`read_aside`.
        """
        layers = self._layers() | self._write(batch_df, f"{folder}/batch", aside)
        for tier in range(_size_tier(sum(layers.values())) + 1):
            tier_layers = {
                name: row_count
                for name, row_count in layers.items()
                if _size_tier(row_count) == tier
            }
            if len(tier_layers) >= LAYERS_PER_TIER:
                layers = {
                    name: row_count
                    for name, row_count in layers.items()
                    if name not in tier_layers
                }
                layers |= self._write(
                    self._scan_by_key(tier_layers), f"{folder}/tier-{tier}"
                )
        return {"layers": layers}

    def read_aside(self, folder: str, schema: StructType) -> DataFrame:
        """Read the rows that :meth:`append` excluded from the table when writing to ``folder``."""
        batch_path = f"{folder}/batch"
        paths = (
            f"{batch_path}/{name}"
            for name in list_names(self.spark, batch_path, "aside=true")
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, path: str, aside: Column | None = None
    ) -> dict[str, int]:
        observation = Observation()
        layer = "/".join(path.split("/")[-2:])
        sorted_df = self.combine(df).sortWithinPartitions(self.time_column)
        if aside is None:
            sorted_df.observe(observation, count("*").alias("rows")).write.parquet(path)
        else:
            flagged_df = sorted_df.withColumn("aside", aside.eqNullSafe(True))
            observed_df = flagged_df.observe(
                observation, count_if(~col("aside")).alias("rows")
            )
            with overridden(df.sparkSession, _UNSORTED_WRITE):
                observed_df.write.partitionBy("aside").parquet(path)
            layer += "/aside=false"
        row_count = observation.get["rows"]
        return {layer: row_count} if row_count else {}

    def _layers(self) -> dict[str, int]:
        latest_commit = Journal(self.spark, self.location).latest()
        if latest_commit and "layers" not in latest_commit.facts:
            raise MigrationError(
                f"{self.location} holds something other than a stream's table"
            )
        return latest_commit.facts["layers"] if latest_commit else {}

    def _scan(self, layers: dict[str, int]) -> DataFrame:
        paths = (f"{self.location}/{name}" for name in layers)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _scan_by_key(self, layers: dict[str, int]) -> DataFrame:
        """Scan and repartition by key, if set. Keys are unique per layer, so a map-side combine would not help."""
        df = self._scan(layers)
        return df.repartition(*self.key) if self.key else df


def _size_tier(row_count: int) -> int:
    return int(math.log(max(row_count, 1), LAYERS_PER_TIER))
