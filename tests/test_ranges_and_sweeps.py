"""Operators that spread one busy vehicle or driver over many tasks, against plain Python on invented rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from convoy.operators.intervals import overlap_losers
from convoy.operators.ranges import with_neighbour, with_running_total
from convoy.plans.operations import driver_double_bookings

DAY = datetime(2024, 1, 1)
HISTORY = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double"


@pytest.fixture()
def many_ranges(spark):
    """Keep small tables in several ranges, as large ones are."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def test_neighbours_and_totals_of_a_busy_group(spark, many_ranges):
    rng = random.Random(2)
    rows = [(rng.choice(["busy", "busy", "busy", "b", None]), i, rng.choice([None, 1, 5])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(4)
    groups = defaultdict(list)
    for k, at, v in rows:
        groups[k].append((at, v))
    for ahead in (False, True):
        found = with_neighbour(df, ["k"], ["at"], {"other_v": "v", "other_at": "at"}, ahead)
        want = {}
        for members in groups.values():
            members = members[::-1] if ahead else members
            want |= {at: (before[1], before[0]) for (at, _), before in zip(members, [(None, None), *members])}
        assert {r.at: (r.other_v, r.other_at) for r in found.collect()} == want
    total = {r.at: r.total for r in with_running_total(df.fillna(0), ["k"], ["at"], "v", "total").collect()}
    assert total == {at: sum(v or 0 for a, v in members if a <= at) for members in groups.values() for at, _ in members}


@pytest.mark.parametrize("seed, hours", [(1, 40), (2, 400)])
def test_overlap_losers_of_a_busy_vehicle(spark, seed, hours):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        start = DAY + timedelta(hours=rng.randrange(hours))
        # Some stay open, some end before they start, many touch others.
        end = None if rng.random() < 0.05 else start + timedelta(hours=rng.choice([-5, 0, 1, 2, 3, 10]), seconds=rng.choice([0, 0, 1]))
        rows.append((rng.choice(["busy", "busy", "v"]), f"D{rng.randrange(4)}", start, end, float(rng.randrange(300, 310))))
    far = datetime(9999, 12, 31, 23, 59, 59)
    want = {a[:3] for a in rows for b in rows if a[0] == b[0] and a[1] != b[1] and b[4] > a[4] and a[2] < (b[3] or far) and (a[3] or far) > b[2]}
    got = overlap_losers(spark.createDataFrame(rows, HISTORY), ["vin"], ["vin", "driver_id", "start_date"]).collect()
    assert 0 < len(want) < len({r[:3] for r in rows}) and len(got) == len(want) and {tuple(r) for r in got} == want


def test_overlap_cells_are_not_broadcast(spark, scratch):
    rows = [("v", f"D{i % 3}", DAY + timedelta(hours=i), None, float(i)) for i in range(50)]
    spark.createDataFrame(rows, HISTORY).write.parquet(f"{scratch}/bookings")
    # A table read from files has a known, small size; its cells are many times as large.
    losers = overlap_losers(spark.read.parquet(f"{scratch}/bookings"), ["vin"], ["vin", "driver_id", "start_date"])
    assert "Broadcast" not in losers._jdf.queryExecution().executedPlan().toString() and losers.count() == 49


def test_double_bookings(spark, many_ranges):
    rng = random.Random(4)
    rows = []
    for vin in range(25):
        at = rng.randrange(60)
        while at < 400:
            end = at + rng.randrange(1, 30)
            rows.append((f"V{vin}", rng.choice(["D1", "D1", "D2", "D3"]), DAY + timedelta(days=at), DAY + timedelta(days=end), 1.0))
            at = end + rng.choice([0, 0, 40])
        rows[-1] = (*rows[-1][:3], None, 1.0)
    rows.append(("V0", "D4", DAY, DAY - timedelta(days=1), 1.0))
    as_of = datetime(2025, 1, 1)
    held = defaultdict(lambda: defaultdict(set))
    for vin, driver, start, end, _ in rows:
        day = start
        while day < (end or as_of):
            held[driver][day].add(vin)
            day += timedelta(days=1)
    want = []
    for driver, days in held.items():
        stretch = None
        for day in sorted(days):
            if len(days[day]) < 2:
                stretch = None
            elif stretch and stretch[2] == day:
                stretch[2:] = [day + timedelta(days=1), max(stretch[3], len(days[day])), stretch[4] | days[day]]
            else:
                stretch = [driver, day, day + timedelta(days=1), len(days[day]), set(days[day])]
                want.append(stretch)
    got = driver_double_bookings(spark.createDataFrame(rows, HISTORY)).collect()
    assert len(want) > 5 and sorted(map(tuple, got)) == sorted((*s[:4], sorted(s[4])) for s in want)
