"""Skew-resistant, order-dependent operations per room or device.

A window partitioned by room sorts the largest room in a single task. Here each key's rows are first
split into ordered slices that are processed independently. Only a fixed number of rows per slice
then go through a window over the whole key, to correct results across slice boundaries. Results
are exact and do not depend on where the boundaries fall.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    when,
    zeroifnull,
)

from sensorferry.functions.columns import alias_columns
from sensorferry.functions.times import HOUR, MICROSECOND, to_micros
from sensorferry.operators.skew import hot_keys, is_hot_key

SLICE = "slice"
SLICE_WIDTH = 6 * HOUR

# A hot slice is split 64 ways, up to three times, which reduces six hours to 82 milliseconds.
_FINE_SLICES, _REFINEMENTS = 64, 3

LagAccessor = Callable[[str], Column]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def time_slice_start(time_col: Column | str, width: timedelta) -> Column:
    """Return the start, in microseconds, of the ``width``-sized slice containing the timestamp."""
    return to_micros(time_col) - pmod(to_micros(time_col), lit(width // MICROSECOND))


def assign_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Add each row's ``slice``, subdividing any hot slices detected by sampling."""
    min_width = max(width // _FINE_SLICES**_REFINEMENTS, MICROSECOND)
    sliced = df.withColumn(
        SLICE, time_slice_start(time_col, min_width * _FINE_SLICES**_REFINEMENTS)
    )
    for level in reversed(range(_REFINEMENTS)):
        if not (hot_slices := hot_keys(sliced, [*keys, SLICE])):
            break
        subslice = time_slice_start(time_col, min_width * _FINE_SLICES**level)
        refined_slice = when(
            is_hot_key([*keys, SLICE], hot_slices), subslice
        ).otherwise(col(SLICE))
        sliced = sliced.withColumn(SLICE, refined_slice)
    return sliced


def apply_bounded_window(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_offset: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply window logic that reads at most ``max_offset`` rows either way, regardless of time gaps.

    Interior rows have all their neighbours within their slice. Rows near a slice boundary are
    computed in a window over the boundary rows of all the key's slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window)
    with_depth = sliced.withColumn(
        "depth", least(row_number, count("*").over(full_frame) - row_number + 1)
    )
    depth = col("depth")
    interior_rows = window_fn(with_depth, slice_window).filter(depth > max_offset)
    boundary_rows = window_fn(
        with_depth.filter(depth <= 2 * max_offset),
        Window.partitionBy(*keys).orderBy(*order_by),
    )
    return interior_rows.unionByName(boundary_rows.filter(depth <= max_offset)).drop(
        SLICE, "depth"
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues_run: Callable[[LagAccessor], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row, for keys known to have few rows.

    ``continues_run`` receives an accessor for the previous row and returns whether the current row
    extends that row's run. ``aggregates`` holds the expressions to compute per run.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    run_start_flag = when(
        continues_run(lambda name: lag(name).over(window)), 0
    ).otherwise(1)
    flagged = df.withColumn("starts_run", run_start_flag)
    with_run_id = flagged.withColumn(
        "run", F.sum("starts_run").over(cumulative_frame(window))
    )
    return with_run_id.groupBy(*keys, "run").agg(*alias_columns(aggregates)).drop("run")


def collapse_sliced_runs(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues_run: Callable[[LagAccessor], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Apply :func:`collapse_runs` to keys with any number of rows.

    Runs are collapsed within slices, then the first and last runs of each slice are merged across
    boundaries. Input rows must therefore have the schema of a run, with a column for each of
    ``aggregates``.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    is_boundary = (
        lag(SLICE).over(slice_window).isNull() | lead(SLICE).over(slice_window).isNull()
    )
    partial_runs = collapse_runs(
        sliced.withColumn("at_cut", is_boundary),
        [*keys, SLICE],
        order_by,
        continues_run,
        {**aggregates, "at_cut": bool_or("at_cut")},
    )
    runs = collapse_runs(
        partial_runs.withColumn("finished_in", when(~col("at_cut"), col(SLICE))),
        [*keys, "finished_in"],
        order_by,
        lambda previous: (previous(SLICE) != col(SLICE)) & continues_run(previous),
        aggregates,
    )
    return runs.drop("finished_in")


def carry_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    window_fn: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to each row that are derived from its key's per-slice ``aggregates``.

    ``window_fn`` receives a window over a key's aggregates, ordered by slice, and returns the columns.
    """
    per_slice = sliced.groupBy(*keys, SLICE).agg(*alias_columns(aggregates))
    columns = alias_columns(window_fn(Window.partitionBy(*keys).orderBy(SLICE)))
    return sliced.join(per_slice.select(*keys, SLICE, *columns), [*keys, SLICE])


def with_nearest_non_null(
    sliced: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add the previous and next non-null ``value_col`` per key, as ``before`` and ``after``."""

    def nearest_non_null(
        function_name: str, col_name: str, window: WindowSpec
    ) -> Column:
        return expr(f"{function_name}({col_name}) ignore nulls").over(window)

    sort_key = when(col(value_col).isNotNull(), col(order_by))
    with_adjacent_values = carry_across_slices(
        sliced,
        keys,
        {
            "opening": min_by(value_col, sort_key),
            "closing": max_by(value_col, sort_key),
        },
        lambda window: {
            "before": nearest_non_null("lag", "closing", window),
            "after": nearest_non_null("lead", "opening", window),
        },
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(order_by)
    return with_adjacent_values.withColumns(
        {
            "before": coalesce(
                nearest_non_null("lag", value_col, slice_window), "before"
            ),
            "after": coalesce(
                nearest_non_null("lead", value_col, slice_window), "after"
            ),
        }
    )


def running_totals(
    sliced: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each of ``amounts`` over all rows, without a global sort."""
    with_offsets = carry_across_slices(
        sliced,
        [],
        {name: F.sum(amount) for name, amount in amounts.items()},
        lambda window: {
            name: F.sum(name).over(preceding_frame(window)) for name in amounts
        },
    )
    cumulative_window = cumulative_frame(Window.partitionBy(SLICE).orderBy(*order_by))
    return with_offsets.withColumns(
        {
            name: zeroifnull(name) + F.sum(amount).over(cumulative_window)
            for name, amount in amounts.items()
        }
    )
