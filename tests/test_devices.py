"""Tests for device and travel signals, using synthetic device and location data."""

import pytest

from tillwatch.operators.devices import with_session_signals
from tillwatch.sources.tables import local_table

PHONE, SHARED = 1, 2
PARIS = (48.8566, 2.3522)
LONDON = (51.5074, -0.1278)
SYDNEY = (-33.8688, 151.2093)
SESSIONS = [
    (1, "C1", 0, PHONE, *PARIS),
    (2, "C1", 5, PHONE, *LONDON),
    (3, "C1", 5, None, 90.5, 0.0),
    (4, "C1", 6, SHARED, *SYDNEY),
    (5, "C2", 2, SHARED, *SYDNEY),
    (6, "C1", 6, SHARED, *SYDNEY),
    (7, None, 1, SHARED, *PARIS),
    (8, "C1", None, PHONE, *PARIS),
]


@pytest.fixture(scope="module")
def signals(spark):
    schema = "txn_id bigint, nameOrig string, step int, device_id bigint, latitude double, longitude double"
    df = local_table(spark, SESSIONS, schema)
    return (
        with_session_signals(df.select("txn_id"), df, df)
        .orderBy("txn_id")
        .toArrow()
        .to_pydict()
    )


def test_new_device_flags_first_use_per_sender(signals):
    assert signals["new_device"] == [1, 0, None, 1, 1, 0, None, None]


def test_device_sender_count_has_no_lookahead(signals):
    assert signals["device_senders"] == [1, 1, None, 2, 1, 2, None, None]


def test_travel_is_measured_from_previous_valid_location(signals):
    assert signals["distance_km"] == pytest.approx(
        [None, 344, None, 16_994, None, 0, None, None], abs=1
    )
    assert signals["gap_hours"] == [None, 5, None, 1, None, 0, None, None]
    assert signals["impossible_travel"] == [None, 0, None, 1, None, 0, None, None]
