"""A Parquet table of readings that supports copy-on-write batch merges.

Rows are partitioned by the day or month of a timestamp in their key, so a batch can only match rows
in its own partitions. A merge rewrites those partitions in a new commit and references the existing
files for the rest. Readers see the previous snapshot until the commit completes. Each file holds a
distinct, sorted time range, so time filters can skip files within a partition.
"""

from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from sensorferry.errors import MigrationError
from sensorferry.functions.times import day_of, month_of
from sensorferry.schema import READING_SCHEMA, TIME_FIRST_KEY, build_schema
from sensorferry.storage.folders import list_names, qualified_uri
from sensorferry.storage.journal import Journal

PARTITION_GRAINS = {"month": month_of, "day": day_of}


class KeyedTable:
    """A keyed table at ``location``, which is empty until its first commit.

    ``grain`` sets the partition granularity of a new table; an existing table keeps its own. Daily
    partitions suit large tables with frequent small merges.
    """

    def __init__(self, spark: SparkSession, location: str, grain: str = "month"):
        self.spark = spark
        self.journal = Journal(spark, location)
        self.grain = grain

    @classmethod
    def for_writing(cls, spark: SparkSession, location: str) -> "KeyedTable":
        """Open the table for writing, failing if it would shadow a plain Parquet table."""
        if list_names(spark, location, "{*.parquet,*=*}"):
            raise MigrationError(
                f"{location} is plain Parquet; adopt it into a keyed table first"
            )
        return cls(spark, location)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.journal.latest() is not None

    def adopt(self, parquet_location: str) -> None:
        """Initialize from a plain Parquet table, which is read in place until the first merge."""
        if self.exists():
            raise MigrationError(f"there is a table at {self.journal.location} already")
        metadata = {"adopted": unquote(qualified_uri(self.spark, parquet_location))}
        self.journal.commit("adopt", lambda _: self._state() | metadata)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        state = self._state()
        return self._scan(state, state["periods"])

    def last_written(self, **extra_columns: DataType) -> DataFrame:
        """Read the partitions written by the latest merge, with any ``extra_columns`` it added."""
        schema = StructType([*READING_SCHEMA, *build_schema(**extra_columns)])
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(f"{self.journal.latest().folder}/rows")

    def merge(
        self,
        folder: str,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> dict:
        """Write ``merge_fn(existing rows, batch_df)`` to ``folder`` and return the commit metadata.

        ``merge_fn`` receives the rows stored in the affected partitions and must keep all their keys.
        """
        state = self._state()
        period = PARTITION_GRAINS[state["grain"]]("jptime")
        affected_periods = []
        if state["periods"]:
            affected_periods = [
                row[0]
                for row in batch_df.select(period.cast("string")).distinct().collect()
            ]
        merged_df = merge_fn(
            self._scan(state, affected_periods), batch_df
        ).repartitionByRange(*TIME_FIRST_KEY)
        sorted_df = merged_df.withColumn("period", period).sortWithinPartitions(
            "period", "jptime"
        )
        sorted_df.write.partitionBy("period").parquet(f"{folder}/rows")
        written_partitions = list_names(self.spark, f"{folder}/rows", "period=*")
        commit_name = folder.rsplit("/", 1)[1]
        updated_periods = {
            name.removeprefix("period="): commit_name for name in written_partitions
        }
        return {"grain": state["grain"], "periods": state["periods"] | updated_periods}

    def superseded(self) -> list[str]:
        """List partition folders replaced by later merges, safe to delete once no longer in use."""
        state = self._state()
        partition_folders = {
            f"{rows_folder}/{name}"
            for rows_folder in self.journal.outputs("rows")
            for name in list_names(self.spark, rows_folder, "period=*")
        }
        return sorted(
            partition_folders.difference(self._folders(state, state["periods"]))
        )

    def _folders(self, state: dict, periods: Iterable[str]) -> list[str]:
        return [
            f"{self.journal.location}/{state['periods'][period]}/rows/period={period}"
            for period in periods
            if period in state["periods"]
        ]

    def _state(self) -> dict:
        latest_commit = self.journal.latest()
        if latest_commit and "periods" not in latest_commit.facts:
            raise MigrationError(f"{self.journal.location} does not hold a keyed table")
        return (
            latest_commit.facts
            if latest_commit
            else {"grain": self.grain, "periods": {}}
        )

    def _scan(self, state: dict, periods: Iterable[str]) -> DataFrame:
        if "adopted" in state:
            return self.spark.read.schema(READING_SCHEMA).parquet(state["adopted"])
        folders = self._folders(state, periods)
        df = self.spark.read.schema(READING_SCHEMA).parquet(*folders)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return df if folders else df.limit(0)
