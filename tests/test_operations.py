"""Operational views checked against brute-force computations on small invented rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from convoy.plans import operations

HIST = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double, region string"
TELE = "vin string, driver_id string, speed int, event_timestamp timestamp, event_date string"


def test_utilization_matches_day_by_day_count(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        start = datetime(2023, 12, 20) + timedelta(hours=rng.randrange(24 * 400))
        end = None if rng.random() < 0.2 else start + timedelta(hours=rng.randrange(1, 24 * 40))
        rows.append(("V{:07d}".format(rng.randrange(12)), "DRV_0001", start, end, 500.0, rng.choice(["North", "South"])))
    hist = spark.createDataFrame(rows, HIST)
    models = {"V{:07d}".format(i): rng.choice(["Hauler", "Tipper"]) for i in range(12)}
    registry = spark.createDataFrame(list(models.items()), "vin string, model string")
    days, vins = defaultdict(int), defaultdict(set)
    d = date(2024, 1, 1)
    while d <= date(2024, 12, 31):
        t = datetime(d.year, d.month, d.day) + timedelta(days=1)
        for vin, _, start, end, _, region in rows:
            if start < t and (end is None or end >= t):
                key = (region, models[vin], d.strftime("%Y-%m"))
                days[key] += 1
                vins[key].add(vin)
        d += timedelta(days=1)
    expected = sorted((k[0], k[1], k[2], days[k], len(vins[k])) for k in days)
    got = sorted(tuple(r) for r in operations.fleet_utilization_by_region(hist, registry).collect())
    assert got == expected


def test_speeding_streaks_match_scan(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        ts = datetime(2024, 1, 1 + rng.randrange(2), rng.randrange(24), rng.randrange(60), rng.randrange(60))
        speed = rng.choice([None, 50, 100, 111, 130, 150])
        rows.append(("AB12CD3" + str(rng.randrange(2)), "DRV_000" + str(rng.randrange(3)), speed, ts,
                     ts.strftime("%Y-%m-%d")))
    keyed = {}
    for r in rows:
        keyed[(r[0], r[3])] = r
    rows = list(keyed.values())
    tele = spark.createDataFrame(rows, TELE)
    expected = []
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1], r[4])].append(r)
    for (driver, day), pings in groups.items():
        pings.sort(key=lambda r: (r[3], r[0]))
        run = []
        for p in pings + [None]:
            if p is not None and p[2] is not None and p[2] > 110:
                run.append(p)
                continue
            if run:
                expected.append((driver, day, run[0][3], run[-1][3], len(run), max(x[2] for x in run),
                                 len({x[0] for x in run})))
            run = []
    got = sorted(tuple(r) for r in operations.driver_speeding_streaks(tele).collect())
    assert got == sorted(expected)
