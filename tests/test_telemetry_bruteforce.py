"""Telemetry cleaning against a message-by-message computation on random invented pings."""

import json
import random
import re
from collections import Counter
from datetime import datetime, timedelta

from convoy.plans import telemetry

MSG = "topic_partition int, msg_offset bigint, msg_time timestamp, value binary"
HIST = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double"


def _ts(v):
    try:
        return datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if isinstance(v, str) else None
    except ValueError:
        return None


def test_cleaning_matches_message_by_message(spark):
    rng = random.Random(29)
    base = datetime(2024, 5, 1)
    history = [("AB12CD34", "DRV_0001", base, base + timedelta(days=2), 500.0),
               ("AB12CD34", "DRV_0002", base + timedelta(days=2), None, 600.0),
               ("XY12CD34", "DRV_0001", base + timedelta(days=1), base + timedelta(days=1, hours=6), 550.0)]
    msgs = []
    for i in range(600):
        when = base + timedelta(minutes=15 * rng.randrange(4 * 24 * 4))
        payload = {"vin": rng.choice(["AB12CD34", " ab12cd34 ", "XY12CD34", "BAD", None]),
                   "driver_id": rng.choice(["DRV_0001", "drv_0002", "DRV_X", None]),
                   "speed": rng.choice([None, -1, 50, 111, 201, 90]),
                   "lat": rng.choice([None, 10.5, 95.0, 12.25]), "long": rng.choice([70.5, -181.0, None]),
                   "event_timestamp": rng.choice([when.strftime("%Y-%m-%d %H:%M:%S")] * 6 + ["soon", None])}
        msgs.append(json.dumps(payload))
    msgs += msgs[:80]  # the same payloads delivered again under new offsets
    frame = spark.createDataFrame([(0, i, base, m.encode()) for i, m in enumerate(msgs)], MSG)
    silver, rejects = telemetry.clean_telemetry(telemetry.decode_ping_messages(frame),
                                                spark.createDataFrame(history, HIST))

    reasons, candidates = Counter(), {}
    for m in msgs:
        p = json.loads(m)
        vin = p["vin"].strip(" ").upper() if p["vin"] is not None else None
        driver = p["driver_id"].upper() if p["driver_id"] is not None else None
        ts = _ts(p["event_timestamp"])
        speed, lat, lon = p["speed"], p["lat"], p["long"]
        checks = [("VIN_NULL", vin is None), ("VIN_INVALID", vin is not None and not re.fullmatch(r"[A-Z0-9]{8}", vin)),
                  ("DRIVER_NULL", driver is None),
                  ("DRIVER_INVALID", driver is not None and not re.fullmatch(r"DRV_[0-9]+", driver)),
                  ("TIMESTAMP_INVALID", ts is None), ("SPEED_INVALID", speed is not None and not 0 <= speed <= 200),
                  ("LAT_INVALID", lat is not None and not -90 <= lat <= 90),
                  ("LONG_INVALID", lon is not None and not -180 <= lon <= 180)]
        failed = [r for r, bad in checks if bad]
        if failed:
            reasons[failed[0]] += 1
            continue
        if not any(v == vin and d == driver and s <= ts and (e is None or ts <= e) for v, d, s, e, _ in history):
            reasons["ASSIGNMENT_NOT_FOUND"] += 1
            continue
        row = (driver, speed, lat, lon)
        key = tuple((x is None, x if x is not None else 0) for x in row)
        best = candidates.get((vin, ts))
        if best is None or key < best[0]:
            candidates[(vin, ts)] = (key, row)
    expected = sorted(((vin, row[0], row[1], row[2], row[3], ts) for (vin, ts), (_, row) in candidates.items()),
                      key=str)
    got = sorted(((r.vin, r.driver_id, r.speed, r.lat, r.long, r.event_timestamp) for r in silver.collect()), key=str)
    assert got == expected
    assert Counter(r.corruption_reason for r in rejects.collect()) == reasons
    flags = {r.speed_flag for r in silver.filter("speed > 110").collect()}
    assert flags <= {"HIGH"}
