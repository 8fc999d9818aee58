"""Per-room time series: latest values, rollups, outages, resampling, episodes and sensor faults."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    explode,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from sensorferry.functions.measurements import finite_or_null, is_finite
from sensorferry.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    day_of,
    floor_time,
    from_micros,
    micros_between,
    month_of,
    to_micros,
)
from sensorferry.operators.ordered import (
    SLICE,
    SLICE_WIDTH,
    collapse_sliced_runs,
    assign_slices,
    apply_bounded_window,
    time_slice_start,
)
from sensorferry.schema import KEY_COLUMNS, TIME

# Devices report at least every ten minutes, so a gap above this threshold is an outage.
MAX_READING_GAP = 30 * MINUTE
HIGH_PPM = 1_000

STUCK_READINGS = 10
SPIKE_PPM = 300
NEIGHBOURS_EACH_WAY = 3
MIN_NEIGHBOURS = 3
NEIGHBOUR_DISTANCE = HOUR

_ROLLUP_COLUMNS = ["ppm", "temp", "rh"]


def ppm_series(readings: DataFrame) -> DataFrame:
    """Select the key columns and ``ppm`` from readings with a finite CO2 value."""
    return readings.filter(is_finite("ppm")).select(*KEY_COLUMNS, "ppm")


def latest_reading_per_room(readings: DataFrame) -> DataFrame:
    """Return each room's latest finite CO2, temperature and humidity, each with its timestamp."""
    aggregates = [F.max("jptime").alias("last_jptime")]
    for name in _ROLLUP_COLUMNS:
        measured_at = when(is_finite(name), col("jptime"))
        aggregates += [
            max_by(name, measured_at).alias(name),
            F.max(measured_at).alias(f"{name}_at"),
        ]
    return readings.groupBy("number").agg(*aggregates)


def room_rollups(readings: DataFrame) -> DataFrame:
    """Aggregate each room by hour, day and month. Coarser grains roll up the hourly aggregates."""
    hourly = readings.groupBy("number", floor_time("jptime", HOUR).alias("hour")).agg(
        F.count("*").alias("readings"),
        F.min(finite_or_null("ppm")).alias("ppm_min"),
        F.max(finite_or_null("ppm")).alias("ppm_max"),
        *(
            F.count(finite_or_null(name)).alias(f"{name}_count")
            for name in _ROLLUP_COLUMNS
        ),
        *(F.sum(finite_or_null(name)).alias(f"{name}_sum") for name in _ROLLUP_COLUMNS),
    )
    period_starts = {
        "hour": col("hour"),
        "day": day_of("hour"),
        "month": month_of("hour"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast(TIME).alias("period_start"))
        for grain, start in period_starts.items()
    ]

    def mean(name: str) -> Column:
        return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
            f"{name}_mean"
        )

    exploded = hourly.select("*", inline(array(*periods)))
    return exploded.groupBy("number", "grain", "period_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("ppm_count").alias("ppm_count"),
        mean("ppm"),
        F.min("ppm_min").alias("ppm_min"),
        F.max("ppm_max").alias("ppm_max"),
        mean("temp"),
        mean("rh"),
    )


def sensor_outages(
    readings: DataFrame, max_silence: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Find gaps longer than ``max_silence`` in each room's readings. Duplicates are allowed.

    Such a gap cannot fit inside a slice of that width, so only each slice's first and last
    timestamps are shuffled. Rows per room are bounded by the time range, not the device count.
    """
    slices = readings.groupBy(
        "number", time_slice_start("jptime", max_silence).alias(SLICE)
    )
    bounds = slices.agg(F.min("jptime").alias("gap_end"), F.max("jptime").alias("last"))
    room_window = Window.partitionBy("number").orderBy(SLICE)
    gaps = bounds.select(
        "number", lag("last").over(room_window).alias("gap_start"), "gap_end"
    )
    outages = gaps.filter(col("gap_end") - col("gap_start") > lit(max_silence))
    return outages.withColumn("gap_us", micros_between("gap_start", "gap_end"))


def resample_readings(
    readings: DataFrame,
    step: timedelta = 5 * MINUTE,
    max_silence: timedelta = MAX_READING_GAP,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Resample each room's CO2 at ``step`` intervals, interpolating gaps up to ``max_silence``."""

    def with_previous(series: DataFrame, in_order: WindowSpec) -> DataFrame:
        return series.withColumns(
            {"start": lag("end").over(in_order), "start_ppm": lag("ppm").over(in_order)}
        )

    with_micros = ppm_series(readings).withColumn("end", to_micros("jptime"))
    sliced = assign_slices(with_micros, ["number"], "jptime", slice_width)
    segments = apply_bounded_window(sliced, ["number"], ["end"], 1, with_previous)

    # Each reading generates the grid points in (previous timestamp, current timestamp].
    start = col("start")
    end = col("end")
    step_micros = lit(step // MICROSECOND)
    earliest = when(end - start <= max_silence // MICROSECOND, start + 1).otherwise(end)
    first_grid_time = earliest + pmod(-earliest, step_micros)
    grid_times = when(
        first_grid_time <= end, sequence(first_grid_time, end, step_micros)
    )
    grid = segments.withColumn("mark", explode(grid_times))

    grid_time = col("mark")
    ppm = col("ppm")
    start_ppm = col("start_ppm")
    interpolated = start_ppm + (ppm - start_ppm) * ((grid_time - start) / (end - start))
    return grid.select(
        "number",
        from_micros(grid_time).alias("grid_time"),
        when(grid_time == end, ppm).otherwise(interpolated).alias("ppm"),
        (grid_time != end).alias("interpolated"),
    )


def high_co2_episodes(
    readings: DataFrame,
    threshold: float = HIGH_PPM,
    max_silence: timedelta = MAX_READING_GAP,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Sessionize each room's consecutive readings above ``threshold`` into episodes.

    A reading at or below the threshold, or a gap longer than ``max_silence``, ends an episode.
    """
    initial_runs = ppm_series(readings).select(
        "number",
        col("jptime").alias("first_jptime"),
        col("jptime").alias("last_jptime"),
        lit(1).alias("readings"),
        col("ppm").alias("peak_ppm"),
        col("jptime").alias("peak_at"),
        col("ppm").alias("total_ppm"),
    )
    is_high = col("peak_ppm") > threshold
    runs = collapse_sliced_runs(
        assign_slices(initial_runs, ["number"], "first_jptime", slice_width),
        ["number"],
        ["first_jptime"],
        lambda previous: (
            ((previous("peak_ppm") > threshold) == is_high)
            & (col("first_jptime") - previous("last_jptime") <= lit(max_silence))
        ),
        {
            "first_jptime": F.min("first_jptime"),
            "last_jptime": F.max("last_jptime"),
            "readings": F.sum("readings"),
            "peak_ppm": F.max("peak_ppm"),
            "peak_at": min_by("peak_at", struct(-col("peak_ppm"), "peak_at")),
            "total_ppm": F.sum("total_ppm"),
        },
    )
    episodes = runs.filter(is_high).withColumn(
        "mean_ppm", col("total_ppm") / col("readings")
    )
    return episodes.drop("total_ppm")


def flag_sensor_faults(
    readings: DataFrame, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Return CO2 readings flagged as ``stuck`` (flatlined) or ``spike`` (a local outlier)."""
    with_micros = ppm_series(readings).withColumn("time", to_micros("jptime"))
    sliced = assign_slices(with_micros, ["number"], "jptime", slice_width)
    window_radius = max(STUCK_READINGS - 1, NEIGHBOURS_EACH_WAY)
    features = apply_bounded_window(
        sliced, ["number"], ["jptime"], window_radius, _with_anomaly_features
    )
    is_spike = coalesce(F.abs(col("ppm") - col("local_median")) > SPIKE_PPM, lit(False))
    flagged = features.select(
        *KEY_COLUMNS, "ppm", "local_median", "stuck", is_spike.alias("spike")
    )
    return flagged.filter(col("stuck") | col("spike"))


def _with_anomaly_features(series: DataFrame, in_order: WindowSpec) -> DataFrame:
    def lag_ppm(offset: int) -> Column:
        """Return ``ppm`` lagged by ``offset``, or NaN if that row is missing or too far in time."""
        distance = F.abs(lag("time", offset).over(in_order) - col("time"))
        in_range = distance <= NEIGHBOUR_DISTANCE // MICROSECOND
        return when(in_range, lag("ppm", offset).over(in_order)).otherwise(math.nan)

    offsets = [
        n for n in range(-NEIGHBOURS_EACH_WAY, NEIGHBOURS_EACH_WAY + 1) if n != 0
    ]
    trailing_frame = in_order.rowsBetween(1 - STUCK_READINGS, 0)
    is_constant = F.min("ppm").over(trailing_frame) == F.max("ppm").over(trailing_frame)
    with_neighbours = series.withColumns(
        {
            "ends_run": is_constant
            & (F.count("*").over(trailing_frame) == STUCK_READINGS),
            "nearby": sort_array(array_remove(array(*map(lag_ppm, offsets)), math.nan)),
        }
    )
    count = size("nearby")
    middle_values = [get("nearby", shiftright(count - delta, 1)) for delta in (1, 0)]
    return with_neighbours.withColumns(
        {
            "stuck": bool_or("ends_run").over(
                in_order.rowsBetween(0, STUCK_READINGS - 1)
            ),
            "local_median": when(
                count >= MIN_NEIGHBOURS, (middle_values[0] + middle_values[1]) / 2
            ),
        }
    )
