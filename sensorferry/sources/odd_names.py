"""Reader for dump files with special names that Spark's built-in file sources cannot handle.

Spark treats names starting with ``.`` or ``_`` as hidden, and Hadoop cannot open names containing
``:``. Such index names occur in practice, so tasks read these files through Arrow's file systems,
splitting large ones into byte ranges. An unreadable file fails the job.
"""

import codecs
import re
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sensorferry.functions.file_names import DUMP_SUFFIX
from sensorferry.storage.folders import file_sizes, qualified_uri

RANGE_BYTES = 32 << 20

_ODD_NAME = "^[._]|:"
_ODD_DUMPS = f"{{[._]*,*:*}}{DUMP_SUFFIX}"
_LINES = "file_name string, block long, line binary"
_RangeReader = Callable[[pa.NativeFile, int, int], list[bytes]]


def is_special_name(file_name: Column) -> Column:
    """Return whether a single-file dump with this name must be read through Arrow."""
    return file_name.rlike(_ODD_NAME)


def scan_special_name_lines(
    spark: SparkSession, folder: str, chosen: Column
) -> DataFrame | None:
    """Read ``file_name``, ``block`` and ``line`` from special-name files matching ``chosen``.

    Return None if the folder has no non-empty special-name dumps.
    """
    ranges = _split_byte_ranges(file_sizes(spark, folder, _ODD_DUMPS))
    return _read_ranges(spark, folder, ranges, chosen, _read_lines_in_range)


def scan_special_name_files(
    spark: SparkSession, folder: str, chosen: Column
) -> DataFrame | None:
    """Read ``file_name`` and ``content`` from special-name files matching ``chosen``.

    Return None if the folder has no special-name dumps.
    """
    whole_file_ranges = [
        (name, 0, size) for name, size in file_sizes(spark, folder, _ODD_DUMPS).items()
    ]
    files_df = _read_ranges(spark, folder, whole_file_ranges, chosen, _read_content)
    return files_df and files_df.select("file_name", col("line").alias("content"))


def stream_special_name_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from new special-name files, in the :func:`scan_special_name_lines` schema."""
    spark.dataSource.register(_SpecialNameDumpSource)
    lines_df = (
        spark.readStream.format(_SpecialNameDumpSource.name())
        .option("folder", qualified_uri(spark, folder))
        .load()
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def _split_byte_ranges(sizes: Mapping[str, int]) -> list[tuple[str, int, int]]:
    return [
        (name, start, min(start + RANGE_BYTES, size))
        for name, size in sizes.items()
        for start in range(0, size, RANGE_BYTES)
    ]


def _read_ranges(
    spark: SparkSession,
    folder: str,
    ranges: list[tuple],
    chosen: Column,
    cut: _RangeReader,
) -> DataFrame | None:
    if not ranges:
        return None
    uri = qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _read_batch(uri, cut, *byte_range.values())
                for byte_range in batch.to_pylist()
            )

    ranges_df = spark.createDataFrame(
        pa.table(list(zip(*ranges)), ["file_name", "start", "end"])
    )
    num_partitions = max(
        sum(end - start for _, start, end in ranges) // RANGE_BYTES,
        len(ranges) // 256,
        1,
    )
    lines_df = (
        ranges_df.filter(chosen)
        .repartition(num_partitions)
        .mapInArrow(read_partition, _LINES)
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@")))


def _read_batch(
    uri: str, cut: _RangeReader, name: str, start: int, end: int
) -> pa.RecordBatch:
    fs, root = _resolve_file_system(uri)
    with fs.open_input_file(f"{root}/{name}") as file:
        lines = pa.array(cut(file, start, end), pa.binary())
    columns = [pa.repeat(name, len(lines)), pa.repeat(start, len(lines)), lines]
    return pa.record_batch(columns, ["file_name", "block", "line"])


def _read_content(file: pa.NativeFile, start: int, end: int) -> list[bytes]:
    return [file.read_at(end - start, start)]


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> list[bytes]:
    """Read the lines that start within a byte range, splitting them as Spark's text source does."""
    aligned_start = _find_line_start(file, start)
    aligned_end = _find_line_start(file, end)
    data = file.read_at(aligned_end - aligned_start, aligned_start)
    return (data if start else data.removeprefix(codecs.BOM_UTF8)).splitlines()


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    while 0 < offset < file.size():
        chunk = file.read_at(1 << 16, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())


class _SpecialNameDumpSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sensorferry_odd_dumps"

    def schema(self) -> str:
        return _LINES

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _SpecialNameDumpReader(self.options["folder"])


class _SpecialNameDumpReader(DataSourceStreamReader):
    """Stream reader whose offsets map file names to sizes. Each micro-batch reads the new files."""

    def __init__(self, uri: str):
        self.uri = uri

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, root = _resolve_file_system(self.uri)
        info_by_name = {
            info.base_name: info for info in fs.get_file_info(FileSelector(root))
        }
        special_names = (
            name
            for name in info_by_name
            if name.endswith(DUMP_SUFFIX) and re.search(_ODD_NAME, name)
        )
        return {
            name: info_by_name[name].size
            for name in sorted(special_names)
            if info_by_name[name].is_file
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        ranges = _split_byte_ranges(
            {name: size for name, size in end.items() if name not in start}
        )
        return [InputPartition(byte_range) for byte_range in ranges]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield _read_batch(self.uri, _read_lines_in_range, *partition.value)
