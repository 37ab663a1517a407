"""The airport daypart on a small hand-made facility: long runs, weighting, accepted reasons."""

import datetime as dt

from stallwise.functions.time import DEFAULT_AS_OF
from stallwise.plans.common import spot_zones
from stallwise.plans.facilities import DAYPARTS, airport_spots, stall_availability
from stallwise.sources.tables import SCHEMAS


def test_airport_runs_are_weighted_by_whole_blocks(spark):
    cities = spark.createDataFrame([(1, "Lakeport", "America/Chicago", "usd", "US")], SCHEMAS["cities"])
    spots = spark.createDataFrame(
        [(1, 1, None), (2, 1, 1), (3, 1, None)], "parking_spot_id BIGINT, city_id BIGINT, actual_spot_id BIGINT")
    opportunities = spark.createDataFrame(
        [("o1", " 1 ", True, False), ("o2", "2", True, False), ("o3", "3", False, False)],
        "opportunity_id STRING, spot_ref STRING, is_airport BOOLEAN, is_deleted BOOLEAN")
    start = dt.datetime(2026, 6, 1, 5, 0)  # Monday 00:00 in Chicago
    rows, slot = [], 0
    for spot in (1, 2, 3):
        for i in range(300):  # 150 hours in a row, inside last week
            slot += 1
            reason = "outside operation hours" if i == 10 else ""
            rows.append((slot, spot, start + dt.timedelta(minutes=30 * i), 50, 5 + i % 7, i == 10, reason, False))
    slots = spark.createDataFrame(
        rows, "slot_id BIGINT, spot_id BIGINT, starts TIMESTAMP_NTZ, transient_total INT, transient_available INT, "
              "is_unavailable BOOLEAN, unavailable_reason STRING, is_cnp BOOLEAN")
    out = stall_availability(slots, spots, spot_zones(spots, cities), DAYPARTS["airport"], DEFAULT_AS_OF,
                             airport_spots(opportunities)).collect()
    assert [r.parking_spot_id for r in out] == [1]  # spot 2 is an alias, spot 3 is no airport
    values = [5 + i % 7 for i in range(1, 300)]
    assert out[0].est_avg_stalls_available == (300 // 2 // 120) * (sum(values) // len(values))
    assert out[0].est_min_stalls_available == 5
