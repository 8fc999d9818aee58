"""Downsample each room's history to readings that are a minimum interval apart.

Whether a reading is kept depends on the last one kept, so the rule is sequential over a room's
entire history. It can still be parallelized by time slice, because the only state a slice needs
is the last kept timestamp:

1. For each slice, compute transitions from every possible first kept timestamp to the last one.
2. For each room, follow these transitions in order to find each slice's initial state.
3. Downsample each slice from its initial state.

A slice covers one day, or less for high-volume rooms. Its timestamps are sorted once into an
array, which is then traversed by binary search.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, inline, sort_array

from sensorferry.functions.tasks import map_rows
from sensorferry.functions.times import DAY, MICROSECOND, MINUTE, from_micros, to_micros
from sensorferry.operators.ordered import SLICE, assign_slices
from sensorferry.storage.folders import materialize


def thin_readings(
    readings: DataFrame,
    min_interval: timedelta = 15 * MINUTE,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Return the keys to keep, with the number of readings each represents in ``stands_for``."""
    gap = max(min_interval // MICROSECOND, 1)
    keys = ["number", SLICE]
    sliced = assign_slices(readings, ["number"], "jptime", slice_width).groupBy(*keys)
    times = sort_array(collect_list(to_micros("jptime"))).alias("times")
    slices = materialize(sliced.agg(times), "slice-times")

    @arrow_udf("array<struct<first: long, last: long>>")
    def compute_transitions(times: pa.Array) -> pa.Array:
        return _to_list_array(
            [_slice_transitions(row.values.to_numpy(), gap) for row in times],
            "first",
            "last",
        )

    @arrow_udf("array<struct<time: long, rows: long>>")
    def downsample(times: pa.Array, states: pa.Array) -> pa.Array:
        pairs = zip(times, states.to_pylist())
        return _to_list_array(
            [_thin_slice(row.values.to_numpy(), state, gap) for row, state in pairs],
            "time",
            "rows",
        )

    transitions = slices.select(
        *keys, inline(compute_transitions("times"))
    ).repartition("number")
    initial_states = map_rows(
        transitions.sortWithinPartitions("number", "first"),
        partial(_propagate_slice_state, gap=gap),
        f"number string, {SLICE} long, before long",
    )
    sampled = slices.join(initial_states, keys).select(
        "number", inline(downsample("times", "before"))
    )
    totals = sampled.groupBy("number", "time").agg(F.sum("rows").alias("stands_for"))
    return totals.select("number", from_micros("time").alias("jptime"), "stands_for")


def _slice_transitions(times: np.ndarray, gap: int) -> np.ndarray:
    """Compute a slice's (first, last) transitions by pointer jumping.

    ``first`` is the latest starting timestamp that leads to ``last`` as the final kept timestamp.
    """
    next_idx = np.searchsorted(times, times + gap)
    last_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
    while not np.array_equal(last_idx, jumped_idx := last_idx[last_idx]):
        last_idx = jumped_idx
    run_ends = np.flatnonzero(np.diff(last_idx, append=-1))
    return np.column_stack([times[run_ends], times[last_idx[run_ends]]])


def _propagate_slice_state(shortcuts: Iterator[dict], gap: int) -> Iterator[tuple]:
    """Yield (room, slice, last timestamp kept before the slice) for each slice."""
    for number, room_transitions in groupby(shortcuts, itemgetter("number")):
        last_kept = None
        for slice_no, transitions in groupby(room_transitions, itemgetter(SLICE)):
            yield number, slice_no, last_kept
            end_times = (
                row["last"]
                for row in transitions
                if last_kept is None or row["first"] >= last_kept + gap
            )
            last_kept = next(end_times, last_kept)


def _thin_slice(times: np.ndarray, prev_kept: int | None, gap: int) -> np.ndarray:
    """Return (kept timestamp, number of this slice's rows it represents) pairs."""
    pairs = []
    last_kept = times[0] if prev_kept is None else prev_kept
    start_idx = 0
    while (next_idx := times.searchsorted(last_kept + gap)) < len(times):
        pairs.append((last_kept, next_idx - start_idx))
        last_kept, start_idx = times[next_idx], next_idx
    return np.array([*pairs, (last_kept, len(times) - start_idx)])


def _to_list_array(pairs: list[np.ndarray], *names: str) -> pa.Array:
    offsets = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(np.vstack(pairs).T, names)
    )
