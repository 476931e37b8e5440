"""Dashboard tables checked against plain computations on small invented rows."""

import random
from collections import defaultdict
from datetime import date, datetime
from statistics import median

import pytest

from convoy.config import FleetConfig
from convoy.operators.ranges import group_median
from convoy.plans import  safety

REFUELS = "vin string, timestamp timestamp, distance_km double, fuel_liters double"
HISTORY = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double, region string, status string"


def test_group_median(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), float(rng.randrange(12))) for _ in range(200)] + [("c", 4.0), ("d", 1.0), ("d", 4.0), ("e", None)]
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    got = {r.g: r.m for r in group_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m").collect()}
    assert got == {g: median(v) for g, v in groups.items()}


def test_policy_trial_equals_separate_runs(spark):
    rng = random.Random(6)
    pings = [("DRV_%d" % rng.randrange(4), date(2024, rng.randrange(1, 4), rng.randrange(1, 29)), rng.choice([None, 80, 95, 105, 115, 130]), int(rng.random() < 0.1))
             for _ in range(200)]
    violations = spark.createDataFrame(pings, "driver_id string, violation_date date, speed int, zone_violation_flag int")
    history = spark.createDataFrame([("V%d" % i, "DRV_%d" % (i % 5), datetime(2024, 1, 1 + i), None if i % 2 else datetime(2024, 2, 20), 300.5 + i, "North", "X")
                                     for i in range(8)], HISTORY)
    config = FleetConfig(as_of=datetime(2024, 4, 1))
    got = {(r.speed_limit, r.strike_threshold): tuple(r)[2:] for r in safety.safety_policy_trial(violations, history, (90, 120), (5, 15, 999), config).collect()}
    assert len(got) == 6
    for (limit, threshold), found in got.items():
        own = FleetConfig(as_of=config.as_of, strike_threshold=threshold)
        flagged = violations.selectExpr("*", f"if(speed > {limit}, 1, 0) speed_violation_flag").selectExpr(
            "*", "greatest(speed_violation_flag, zone_violation_flag) strike_flag")
        daily = safety.daily_driver_strikes(flagged)
        suspended = safety.driver_suspensions(safety.running_monthly_strikes(daily), own)
        kept = safety.strikes_until_suspension(daily, suspended)
        exact = safety.daily_earnings_exact(safety.payable_assignment_days(history, suspended, own), kept, own)
        rows = safety.driver_safety_status(safety.driver_monthly_pay(exact), safety.monthly_strike_totals(kept), suspended).collect()
        sums = [sum(r[c] for r in rows) for c in ("strike_count", "base_rate", "total_deduction_amount", "current_adjusted_rate")]
        assert found == (suspended.count(), *map(pytest.approx, sums))
    empty = safety.safety_policy_trial(violations.limit(0), history.limit(0), (90,), (5,), config)
    assert [tuple(r) for r in empty.collect()] == [(90, 5, 0, 0, 0.0, 0.0, 0.0)]
