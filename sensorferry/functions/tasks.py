"""Helpers for running Python functions over Arrow batches, per value or per partition."""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows from a batch to materialize as Python objects at a time.
_ROW_BATCH_SIZE = 512


def map_values(
    values: Column,
    function_factory: Callable[[], Callable[[Any], Any]],
    return_type: DataType | str,
) -> Column:
    """Apply a function to each value. ``function_factory`` builds it once per task."""
    arrow_type = _arrow_type(return_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = function_factory()
        for batch in batches:
            for results in batched(
                map(function, _iter_python_values(batch)), _ROW_BATCH_SIZE
            ):
                yield pa.array(results, arrow_type)

    return arrow_udf(map_batches, return_type)(values)


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: DataType | str,
) -> DataFrame:
    """Stream each partition, in row order, through a generator that maps row dicts to tuples."""
    arrow_type = _arrow_type(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = function(
            row
            for batch in batches
            for row in _iter_python_values(batch.to_struct_array())
        )
        for results in batched(output_rows, _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return rows.mapInArrow(map_partition, schema)


def _arrow_type(data_type: DataType | str) -> pa.DataType:
    return to_arrow_type(
        DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
    )


def _iter_python_values(values: pa.Array) -> Iterator[Any]:
    for start in range(0, len(values), _ROW_BATCH_SIZE):
        yield from _as_list(values.slice(start, _ROW_BATCH_SIZE))


def _as_list(values: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, using much faster columnar conversion where possible."""
    arrow_type = values.type
    has_no_nulls = values.null_count == 0
    if has_no_nulls and pa.types.is_struct(arrow_type):
        names = [field.name for field in arrow_type]
        return [dict(zip(names, row)) for row in zip(*map(_as_list, values.flatten()))]
    if has_no_nulls and pa.types.is_list(arrow_type):
        items = _as_list(values.flatten())
        offsets = values.offsets.to_numpy()
        return [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    is_int_or_bool = pa.types.is_integer(arrow_type) or pa.types.is_boolean(arrow_type)
    if arrow_type in (pa.string(), pa.binary()) or (has_no_nulls and is_int_or_bool):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()
