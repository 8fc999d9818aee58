"""Device-to-room assignment history and groups of rooms that share devices."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    nullif,
    row_number,
    zeroifnull,
)

from sensorferry.functions.columns import has_text
from sensorferry.operators.cleaning import normalize_room
from sensorferry.operators.components import connected_components
from sensorferry.operators.ordered import (
    SLICE,
    SLICE_WIDTH,
    carry_across_slices,
    collapse_sliced_runs,
    preceding_frame,
    assign_slices,
)
from sensorferry.operators.skew import salted_join, with_group_aggregates
from sensorferry.storage.folders import materialize


def device_room_history(
    readings: DataFrame, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Return each device's room history as numbered validity spans (SCD Type 2).

    A span ends when the device reports a different room.
    """
    order_by = ["valid_from", "number"]
    initial_spans = readings.filter(has_text("ip") & has_text("number")).select(
        "ip",
        "number",
        col("jptime").alias("valid_from"),
        col("jptime").alias("last_seen"),
        lit(1).alias("readings"),
    )
    spans = collapse_sliced_runs(
        assign_slices(initial_spans, ["ip"], "valid_from", slice_width),
        ["ip"],
        order_by,
        lambda previous: previous("number") == col("number"),
        {
            "number": F.min("number"),
            "valid_from": F.min("valid_from"),
            "last_seen": F.max("last_seen"),
            "readings": F.sum("readings"),
        },
    )

    # An IP shared by several rooms can produce one span per reading, so slice spans to avoid skew.
    with_slice_state = carry_across_slices(
        assign_slices(
            materialize(spans, "device-stays"), ["ip"], "valid_from", slice_width
        ),
        ["ip"],
        {"stays": count("*"), "start": F.min("valid_from")},
        lambda window: {
            "stays_before": F.sum("stays").over(preceding_frame(window)),
            "next_start": lead("start").over(window),
        },
    )
    slice_window = Window.partitionBy("ip", SLICE).orderBy(*order_by)
    return with_slice_state.select(
        "ip",
        (zeroifnull("stays_before") + row_number().over(slice_window)).alias("span_no"),
        "number",
        "valid_from",
        "last_seen",
        coalesce(lead("valid_from").over(slice_window), "next_start").alias("valid_to"),
        "readings",
    )


def room_connected_components(hits: DataFrame) -> DataFrame:
    """Group rooms into connected components, where rooms that share a device are connected."""
    normalized = normalize_room(hits.filter(has_text("number")))
    room_devices = normalized.select(
        "number", nullif("ip", lit("")).alias("ip")
    ).distinct()
    room_devices = materialize(room_devices, "room-devices")

    # Link each device's rooms to a single hub room (``home``) to minimize the number of edges.
    with_ip = room_devices.dropna(subset="ip")
    hub_rooms = with_ip.groupBy("ip").agg(F.min("number").alias("home"))
    edges = salted_join(with_ip, hub_rooms, ["ip"], spread_by=["number"]).select(
        "number", "home"
    )
    components = connected_components(edges.toDF("a", "b")).toDF("number", "component")

    rooms = room_devices.select("number", lit(0).alias("devices")).unionByName(
        hub_rooms.select(col("home").alias("number"), lit(1).alias("devices"))
    )
    rooms = rooms.groupBy("number").agg(F.sum("devices").alias("devices"))
    members = rooms.join(components, "number", "left")
    members = members.withColumn("component", coalesce("component", "number"))
    aggregates = {
        "group_id": F.min("number"),
        "group_rooms": count("*"),
        "group_devices": F.sum("devices"),
    }
    members = materialize(members, "room-groups")
    return with_group_aggregates(members, ["component"], aggregates, ["number"]).select(
        "number", *aggregates
    )
