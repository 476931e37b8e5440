import json
import random
from datetime import datetime

from convoy.config import DEFAULT_CONFIG
from convoy.operators import geo
from convoy.plans import telemetry, violations

MSG = "topic_partition int, msg_offset bigint, msg_time timestamp, value binary"
HISTORY = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double"


def _messages(spark, payloads):
    when = datetime(2024, 1, 1)
    rows = [(0, i, when, p.encode("utf-8") if isinstance(p, str) else p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MSG)


def _ping(ts, speed=50, vin="AB12CD34", driver="DRV_0001", lat=10.0, lon=70.0):
    return json.dumps({"vin": vin, "driver_id": driver, "speed": speed, "lat": lat, "long": lon,
                       "event_timestamp": ts})


def test_decode_types(spark):
    # Invented broker payloads, including a truncated one.
    payloads = ['{"vin":"AB12CD34","speed":"73","lat":"10.5","long":70,"event_timestamp":"2024-01-01 00:00:00"}',
                '{"vin":5,"speed":73.5,"lat":null}', '{"vin":"AB1', '[1,2]']
    rows = telemetry.decode_ping_messages(_messages(spark, payloads)).orderBy("msg_offset").collect()
    assert (rows[0].vin, rows[0].speed, rows[0].lat, rows[0].long) == ("AB12CD34", None, None, 70.0)
    assert (rows[1].vin, rows[1].speed, rows[1].lat) == (None, None, None)
    assert all(getattr(r, f) is None for r in rows[2:] for f in telemetry.PING_FIELDS)


def test_interval_ends_inclusive_and_speed_rules(spark):
    history = spark.createDataFrame([("AB12CD34", "DRV_0001", datetime(2024, 1, 1), datetime(2024, 1, 2), 500.0)],
                                    HISTORY)
    payloads = [_ping("2024-01-01 00:00:00"), _ping("2024-01-02 00:00:00"), _ping("2024-01-02 00:00:01"),
                _ping("2024-01-01 01:00:00", speed=-1), _ping("2024-01-01 02:00:00", speed=201),
                _ping("2024-01-01 03:00:00", speed=111), _ping("2024-01-01 04:00:00", speed=200),
                _ping("2024-01-01 05:00:00", speed=None), _ping("2024-01-01 06:00:00", driver="drv_0001")]
    silver, rejects = telemetry.clean_telemetry(telemetry.decode_ping_messages(_messages(spark, payloads)), history)
    assert silver.count() == 6
    flags = {r.speed: r.speed_flag for r in silver.collect()}
    assert flags[111] == "HIGH" and flags[200] == "HIGH" and flags[None] == "NORMAL"
    reasons = sorted(r.corruption_reason for r in rejects.collect())
    assert reasons == ["ASSIGNMENT_NOT_FOUND", "SPEED_INVALID", "SPEED_INVALID"]


def test_zones_around_points(spark, monkeypatch):
    rng = random.Random(3)
    zones = [("Z{}".format(i), lat, lat + rng.choice([0.01, 0.3, 3.0, 40.0]), lon, lon + rng.choice([0.02, 1.0, 90.0]))
             for i, (lat, lon) in enumerate((rng.uniform(-60, 60), rng.uniform(-150, 150)) for _ in range(40))]
    zones.append(("Globe", -90.0, 90.0, -180.0, 180.0))
    zones.append(("Edge", 10.0, 10.5, 70.0, 70.5))
    zdf = spark.createDataFrame(zones, "zone_name string, min_lat double, max_lat double, min_long double, "
                                       "max_long double")
    pts = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(2000)]
    pts += [(5000, 10.0, 70.0), (5001, 10.5, 70.5), (5002, None, 70.2)]
    pdf = spark.createDataFrame(pts, "id long, lat double, long double")
    want = {i: sorted(z for z, *box in zones if lat is not None and box[0] <= lat <= box[1] and box[2] <= lon <= box[3]) for i, lat, lon in pts}
    assert ["Edge", "Globe"] == [z for z in want[5001] if not z.startswith("Z")] and want[5002] == []
    for limit in (geo.BROADCAST_CELLS, 0):
        monkeypatch.setattr(geo, "BROADCAST_CELLS", limit)
        found = geo.with_zones(pdf, zdf, DEFAULT_CONFIG.grid_levels, DEFAULT_CONFIG.grid_max_cells)
        assert {r.id: sorted(r.zones) for r in found.collect()} == want and found.count() == len(pts)


def test_violation_rows_per_zone(spark):
    tele = spark.createDataFrame(
        [("AB12CD34", "DRV_0001", 120, 10.1, 70.1, datetime(2024, 1, 3, 8), "HIGH", "2024-01-03", "2024-01"),
         ("AB12CD34", "DRV_0001", 50, 30.0, 30.0, datetime(2024, 1, 3, 9), "NORMAL", "2024-01-03", "2024-01")],
        "vin string, driver_id string, speed int, lat double, long double, event_timestamp timestamp, "
        "speed_flag string, event_date string, month string")
    zones = spark.createDataFrame([("A", 10.0, 11.0, 70.0, 71.0), ("B", 10.1, 10.2, 70.1, 70.2),
                                   ("Zone_T", -80.0, 80.0, -170.0, 170.0)],
                                  "zone_name string, min_lat double, max_lat double, min_long double, max_long double")
    rows = violations.violation_events(tele, zones).collect()
    assert sorted((r.zone_name or "", r.strike_flag, r.speed_violation_flag) for r in rows) == [
        ("", 0, 0), ("A", 1, 1), ("B", 1, 1)]
    first = {r.event_timestamp.hour: (r.zone_name, r.zone_count) for r in violations.ping_zone_first(tele, zones).collect()}
    assert first == {8: ("A", 2), 9: (None, 0)}
