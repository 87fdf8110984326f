"""Device and location signals: new devices, devices shared by many senders, and impossible travel.

Signals are computed without lookahead. Payments are ordered by ``step``, then by ``txn_id`` within an hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, lit, radians, sin, sqrt, struct, when

from tillwatch.functions.payments import all_not_null, to_flag
from tillwatch.functions.periods import step_as_long
from tillwatch.operators.running import running_sums, with_previous_row
from tillwatch.sources.scratch import stage

EARTH_RADIUS_KM = 6371.0
MAX_TRAVEL_SPEED_KMH = 900.0


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance between two coordinates given in degrees."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    lon_term = (
        cos(radians(latitude))
        * cos(radians(other_latitude))
        * haversine(longitude - other_longitude)
    )
    half_chord = sqrt(haversine(latitude - other_latitude) + lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def device_signals(sessions: DataFrame) -> DataFrame:
    """Compute device signals for each payment that has a device.

    ``new_device`` flags the sender's first use of the device; ``device_senders`` is its running distinct sender count.
    """
    device_uses = sessions.filter(all_not_null("device_id")).select(
        "txn_id", "nameOrig", "device_id", "step"
    )
    first_uses = device_uses.groupBy("nameOrig", "device_id").agg(
        F.min(struct("step", "txn_id")).alias("first")
    )
    flagged = device_uses.join(
        first_uses.select("first.txn_id", lit(1).alias("new_device")), "txn_id", "left"
    )
    flagged = stage(flagged.drop("nameOrig").fillna(0, "new_device"))
    counts = running_sums(
        flagged, [col("step"), col("txn_id")], ["new_device"], by=["device_id"]
    )
    return counts.select(
        "txn_id",
        to_flag(col("new_device")),
        col("new_device_so_far").alias("device_senders"),
    )


def travel_signals(
    sessions: DataFrame, max_kmh: float = MAX_TRAVEL_SPEED_KMH
) -> DataFrame:
    """Compute travel signals between each sender's consecutive payments with valid coordinates.

    Steps are whole hours, so speed is based on the longest possible interval between the two payments.
    """
    coord_cols = ["latitude", "longitude"]
    geolocated = sessions.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    lagged = with_previous_row(
        geolocated, [col("step"), col("txn_id")], ["step", *coord_cols], by=["nameOrig"]
    )
    km = distance_km(
        *map(col, [*coord_cols, "previous.latitude", "previous.longitude"])
    )
    gap = step_as_long() - col("previous.step")
    journeys = lagged.select("txn_id", km.alias("distance_km"), gap.alias("gap_hours"))
    return journeys.withColumn(
        "impossible_travel",
        to_flag(col("distance_km") / (col("gap_hours") + 1) > max_kmh),
    )


def with_session_signals(
    features: DataFrame,
    payments: DataFrame,
    sessions: DataFrame,
    max_kmh: float = MAX_TRAVEL_SPEED_KMH,
) -> DataFrame:
    """Add the device and travel signals to any table keyed by ``txn_id``.

    ``sessions`` has at most one row per payment: ``txn_id, device_id, latitude, longitude``. A payment without a
    session, a sender or a step gets null signals and does not affect other payments.
    """
    valid_payments = payments.filter(all_not_null("nameOrig", "step")).select(
        "txn_id", "nameOrig", "step"
    )
    joined = stage(
        valid_payments.join(
            sessions.select("txn_id", "device_id", "latitude", "longitude"), "txn_id"
        )
    )
    with_devices = features.join(device_signals(joined), "txn_id", "left")
    return with_devices.join(travel_signals(joined, max_kmh), "txn_id", "left")
