"""Earliest-deadline-first scheduling of one-step jobs, in built-in functions and bounded groups.

Time is cut into ranges. A job whose window lies within a range is served there, ahead of every job
that is due after the range. So to the jobs that cross a border, the others are only a number of
busy steps. The crossing jobs are scheduled first, in the same way over wider ranges, which tells
the range that serves each. Then every range is played through on its own. The result is that of
one loop over all steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sensorferry.storage.folders import materialize

# A range holds about so many events, or a few for each open window if that is more.
_EVENTS_PER_RANGE = 1024
_MIN_WIDENING_FACTOR = 4

_JOB_SCHEMA = "struct<deadline: long, id: long>"
_ASSIGNMENT_SCHEMA = "struct<id: long, step: long>"


def assign_steps(jobs: DataFrame, horizon: int, open_windows: int) -> DataFrame:
    """The ``step`` of each ``id``, from its ``release`` and ``deadline``. The lowest id wins ties.

    It must be possible to meet all deadlines, and none may lie past ``horizon``. The ranges are
    sized by ``open_windows``, the most windows that cross any one border between two steps.
    """
    job = struct("deadline", "id").alias("job")
    events = jobs.select(
        col("release").alias("time"), job, lit(0).cast("long").alias("busy")
    )
    widening = max(_MIN_WIDENING_FACTOR, _EVENTS_PER_RANGE // (open_windows + 1))
    return _schedule_events(events, widening * (open_windows + 1), widening, horizon)


def _schedule_events(
    events: DataFrame, width: int, widening: int, horizon: int
) -> DataFrame:
    """An event releases a ``job``, if it has one, and takes ``busy`` steps from its ``time`` on."""
    width = min(width, max(horizon, 1))
    if width < horizon:
        crossing = materialize(_cross_range_events(events, width), "crossing-jobs")
        events = _defer_releases(
            events,
            _schedule_events(crossing, width * widening, widening, horizon),
            width,
        )
    in_order = sort_array(collect_list(struct("time", "job", "busy"))).alias("events")
    ranges = events.groupBy(_range_start("time", width)).agg(in_order)
    return materialize(ranges.select(inline(_schedule_range(col("events")))), "steps")


def _range_start(time: str, width: int) -> Column:
    return col(time) - col(time) % width


def _cross_range_events(events: DataFrame, width: int) -> DataFrame:
    """Each range's first event and its crossing jobs, with the steps that the rest keep busy."""
    start = _range_start("time", width)
    time = col("time")
    crosses = col("job.deadline") - col("start") > width
    work = col("busy") + when(~crosses, 1).otherwise(0)
    whole = Window.partitionBy("start")
    ordered = whole.orderBy("time", "job", "busy")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = events.withColumn("start", start).withColumns(
        {
            "number": row_number().over(ordered),
            "arrived": F.sum(work).over(so_far) - work,
            "total": F.sum(work).over(whole),
        }
    )
    # Work is done at one a step, from the last time that none was waiting.
    numbered = whole.orderBy("number")
    done = summed.withColumn("done", time + F.min(col("arrived") - time).over(numbered))
    busy = coalesce(lead("done").over(numbered), "total") - col("done")
    kept = done.filter(crosses | (col("number") == 1))
    return kept.select(
        "time", when(crosses, col("job")).alias("job"), busy.alias("busy")
    )


def _defer_releases(events: DataFrame, served: DataFrame, width: int) -> DataFrame:
    """Release each job that a later range serves at the start of that range."""
    start = _range_start("step", width)
    job = col("job")

    def event(time: Column, job: Column, busy: Column) -> Column:
        return struct(
            time.alias("time"), job.alias("job"), busy.cast("long").alias("busy")
        )

    left = event(col("time"), lit(None).cast(_JOB_SCHEMA), col("busy"))
    waits = when(start > col("time"), array(left, event(start, job, lit(0))))
    paired = events.join(served, job["id"] == col("id"), "left")
    return paired.select(inline(waits.otherwise(array(struct("time", "job", "busy")))))


def _schedule_range(events: Column) -> Column:
    """Serve all jobs of a range, given its events in the order of time."""

    def state(clock: Column, waiting: Column, served: Column) -> Column:
        return struct(
            clock.alias("clock"), waiting.alias("waiting"), served.alias("served")
        )

    def serving(now: Column, jobs: Column) -> Column:
        def timed(job: Column, place: Column) -> Column:
            return struct(job["id"].alias("id"), (now["clock"] + place).alias("step"))

        return concat(now["served"], transform(jobs, timed))

    def advance(now: Column, event: Column) -> Column:
        until = greatest(now["clock"], event["time"])
        waiting = now["waiting"]
        count = least(until - now["clock"], size(waiting)).cast("int")
        rest = F.slice(waiting, count + 1, size(waiting))
        queue = sort_array(concat(rest, array_compact(array(event["job"]))))
        return state(
            until + event["busy"], queue, serving(now, F.slice(waiting, 1, count))
        )

    empty = (
        array().cast(f"array<{kind}>") for kind in (_JOB_SCHEMA, _ASSIGNMENT_SCHEMA)
    )
    start = state(lit(0).cast("long"), *empty)
    return aggregate(events, start, advance, lambda now: serving(now, now["waiting"]))
