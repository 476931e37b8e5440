"""Stored telemetry and live positions against plain Python, over made-up pings with conflicts and missing coordinates."""

import json
import random
from datetime import datetime, timedelta

import pytest

from convoy.plans import telemetry

HISTORY = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double"
ZONES = "zone_name string, min_lat double, max_lat double, min_long double, max_long double"
DAY = datetime(2024, 3, 1)


def made_up_pings(seed, n=400):
    rng = random.Random(seed)
    pings = []
    for _ in range(n):
        lat = rng.choice([None, 10.0, 12.5])
        pings.append(("AB12CD3" + rng.choice("123"), "DRV_000" + rng.choice("12"), rng.choice([None, 50, 120]), lat, rng.choice([None, 20.0]),
                      DAY + timedelta(minutes=rng.randrange(60))))
    return pings


def messages(spark, pings):
    fields = ("vin", "driver_id", "speed", "lat", "long", "event_timestamp")
    return spark.createDataFrame([(bytearray(json.dumps(dict(zip(fields, (*p[:5], str(p[5]))))).encode()), 0, i, DAY) for i, p in enumerate(pings)],
                                 "value binary, topic_partition int, msg_offset long, msg_time timestamp")


def history(spark, *drivers):
    return spark.createDataFrame([("AB12CD3" + v, d, DAY, None, 500.0) for v in "123" for d in drivers], HISTORY)


def smallest(pings):
    """One ping for each vehicle and instant: the smallest by driver and values, missing ones last."""
    order = lambda p: [(x is None, x) if x is not None else (True, 0) for x in p[1:5]]
    chosen = {}
    for p in sorted(pings, key=order, reverse=True):
        chosen[p[0], p[5]] = p
    return chosen


@pytest.mark.parametrize("tail", ["] junk", " junk", ",1", "],[1", "}", ", 5] junk"])
def test_text_after_a_payload_makes_it_invalid(spark, tail):
    # Deliberately corrupted payloads made up for the test.
    good = '{"vin":"A","speed":5}'
    df = spark.createDataFrame([(bytearray((good + t).encode()),) for t in ("", " \n", tail)], "value binary")
    assert [tuple(r)[:3] for r in telemetry.decode_messages(df).collect()] == [("A", None, 5)] * 2 + [(None, None, None)]
