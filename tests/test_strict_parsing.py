"""Texts that only look like valid values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from convoy.config import FleetConfig
from convoy.functions.parse import parse_iso_timestamp, parse_number
from convoy.plans.context import FleetRun
from convoy.plans.operations import fleet_utilization_by_region
from convoy.plans.telemetry import PING_DRIVER_PATTERN, decode_messages
from convoy.plans.zones import zone_fields


def test_times_need_a_full_date(spark):
    texts = ["2024-06-01", "2024-06-01 10:00:00", "2024-06-01T10:00:00Z", "2024-06-01T10:00:00+05:30", "10:00:00", "2024", "2024-06"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(parse_iso_timestamp("t").cast("string")).collect()]
    assert got == ["2024-06-01 00:00:00", "2024-06-01 10:00:00", "2024-06-01 10:00:00", "2024-06-01 04:30:00", None, None, None]


def test_numbers_have_no_suffix(spark):
    rows = spark.createDataFrame([("12000",), ("1.5e3",), ("12000d",), ("NaN",), ("25.2d",), ("1\n2",)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [12000.0, 1500.0, None, None, None, None]


def test_patterns_reject_a_final_line_feed(spark):
    rows = spark.createDataFrame([("DRV_0001",), ("DRV_0001\n",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(PING_DRIVER_PATTERN)).collect()] == [True, False]


@pytest.mark.parametrize("after, vin", [("", "ABCD1234"), (" ", "ABCD1234"), (" junk", None), ('{"vin": "X"}', None), (', {"vin": "X"}', None)])
def test_a_message_is_one_object(spark, after, vin):
    # Made-up payload.
    rows = spark.createDataFrame([(bytearray(b'{"vin": "ABCD1234", "speed": 10}' + after.encode()),)], "value binary")
    assert decode_messages(rows).first().vin == vin


def test_zone_numbers_keep_their_spelling(spark):
    rows = spark.createDataFrame([('{"zone_name": "A", "min_lat": 22.0, "max_lat": "23.50"}', "f")], "zone_json string, source_file string")
    row = zone_fields(rows).first()
    assert (row.t_min_lat, row.t_max_lat, row.min_lat, row.t_min_long) == ("22.0", "23.50", 22.0, None)


def test_calendar_follows_the_processing_instant():
    assert FleetConfig().calendar_end == date(2024, 12, 31)
    assert FleetConfig(as_of=datetime(2026, 1, 1)).calendar_end == date(2025, 12, 31)


def test_bookings_without_region_are_counted(spark):
    history = spark.createDataFrame([("V1", None, datetime(2024, 3, 1), datetime(2024, 3, 4))],
                                    "vin string, region string, start_date timestamp, end_date timestamp")
    registry = spark.createDataFrame([("V1", "hauler")], "vin string, model string")
    assert [tuple(r) for r in fleet_utilization_by_region(history, registry).collect()] == [(None, "hauler", "2024-03", 3, 1)]


def test_a_changed_folder_starts_a_new_run(spark, scratch):
    spark.range(1).write.parquet(scratch + "/zone_feed.parquet")
    run = FleetRun.of(spark, scratch)
    assert FleetRun.of(spark, scratch) is run
    spark.range(2).write.mode("append").parquet(scratch + "/zone_feed.parquet")
    assert FleetRun.of(spark, scratch) is not run
