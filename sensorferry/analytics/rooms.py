"""Room-level models: temperature calibration and clustering by daily CO2 profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    hour,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from sensorferry.analytics.series import ppm_series
from sensorferry.functions.measurements import is_finite
from sensorferry.operators.ordered import cumulative_frame
from sensorferry.operators.skew import salted_join
from sensorferry.storage.folders import materialize

SLOTS_PER_DAY = 6

_WHOLE_DAY = -1
_ROOMS_PER_TASK = 100_000


def calibrate_temperature_fields(readings: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Regress ``temp`` on ``temperature`` per room and report the raw and calibrated errors.

    Zeros represent missing values and equal pairs may be copies made during cleaning, so both are
    excluded from the least-squares fit.
    """
    temp = col("temp")
    temperature = col("temperature")
    both_valid = (
        is_finite(temp) & is_finite(temperature) & (temp != 0) & (temperature != 0)
    )
    pairs = readings.filter(both_valid & (temp != temperature))
    both_vary = (F.min(temp) < F.max(temp)) & (F.min(temperature) < F.max(temperature))
    coefficients = pairs.groupBy("number").agg(
        regr_slope(temp, temperature).alias("slope"),
        regr_intercept(temp, temperature).alias("intercept"),
        (both_vary & (count("*") >= min_pairs)).alias("usable"),
    )
    # Floating-point sums are order-dependent, so materialize to give every task the same slope.
    coefficients = materialize(coefficients.filter("usable"), "temperature-lines")
    predicted = col("intercept") + col("slope") * temperature
    fitted = salted_join(pairs, coefficients, ["number"], spread_by=["jptime"])
    return fitted.groupBy("number").agg(
        count("*").alias("pairs"),
        first("slope").alias("slope"),
        first("intercept").alias("intercept"),
        avg(F.abs(temp - predicted)).alias("mean_abs_error"),
        avg(F.abs(temp - temperature)).alias("raw_abs_error"),
    )


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each room's ``profile``: its median CO2 per time-of-day slot.

    Empty slots fall back to the room's overall median. Medians are computed from value counts to
    avoid shuffling all readings of a high-volume room to one task.
    """
    slot = floor(hour("jptime") / (24 // SLOTS_PER_DAY))
    slotted = ppm_series(readings).withColumn(
        "slot", explode(array(slot, lit(_WHOLE_DAY)))
    )
    counts = slotted.groupBy("number", "slot", "ppm").count()

    ppm_window = Window.partitionBy("number", "slot").orderBy("ppm")
    full_frame = ppm_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("count").over(cumulative_frame(ppm_window))
    midpoint = F.sum("count").over(full_frame) / 2
    spans_midpoint = (running_count >= midpoint) & (
        running_count - col("count") <= midpoint
    )
    median_rows = counts.withColumn("in_middle", spans_midpoint).filter("in_middle")

    overall_median, *slot_medians = (
        avg(when(col("slot") == slot_no, col("ppm")))
        for slot_no in [_WHOLE_DAY, *range(SLOTS_PER_DAY)]
    )
    profile = array(*(coalesce(median, overall_median) for median in slot_medians))
    return median_rows.groupBy("number").agg(profile.alias("profile"))


def cluster_room_profiles(
    readings: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster daily profiles with k-means and add each room's ``distance`` to its centroid."""
    profiles = materialize(daily_profiles(readings), "room-profiles")
    num_rooms, profiles_differ = profiles.agg(
        count("*"), F.min("profile") != F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    # Seeded initialization is only reproducible with deterministic partitioning and row order.
    num_partitions = num_rooms // _ROOMS_PER_TASK + 1
    partitioned = profiles.repartition(num_partitions, "number").sortWithinPartitions(
        "number"
    )
    points = partitioned.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(points)
    assigned = model.transform(points).drop("features")

    slots = range(SLOTS_PER_DAY)
    centroid = array(*(avg(col("profile")[slot]) for slot in slots)).alias("centre")
    centroids = broadcast(assigned.groupBy("cluster_no").agg(centroid))
    distance = sqrt(
        sum((col("profile")[slot] - col("centre")[slot]) ** 2 for slot in slots)
    )
    return assigned.join(centroids, "cluster_no").select(
        "number", "profile", "cluster_no", distance.alias("distance")
    )
