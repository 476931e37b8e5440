"""Driver pay against a day-by-day computation on random invented bookings and strikes."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from convoy.config import FleetConfig
from convoy.plans import safety

HIST = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double, region string, " \
       "status string, ingestion_time timestamp"


def test_monthly_pay_matches_day_by_day(spark):
    rng = random.Random(23)
    as_of = datetime(2024, 4, 1)
    drivers = ["DRV_000" + str(i) for i in range(5)]
    rows = []
    for i in range(40):
        start = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 80))
        end = None if rng.random() < 0.3 else start + timedelta(hours=rng.randrange(0, 24 * 30))
        rate = round(rng.uniform(300, 2000), 2)
        rows.append(("V{:07d}".format(i), rng.choice(drivers), start, end, rate, None, "ARCHIVED", None))
    suspended = {"DRV_0001": date(2024, 2, 10), "DRV_0003": date(2024, 3, 1)}
    strikes = {(rng.choice(drivers), date(2024, 1, 1) + timedelta(days=rng.randrange(90))): rng.randrange(1, 30)
               for _ in range(60)}
    kept = {k: v for k, v in strikes.items() if k[0] not in suspended or k[1] <= suspended[k[0]]}

    gross = defaultdict(Decimal)
    for _, driver, start, end, rate, *_ in rows:
        first = start.date()
        bound = end.date() if end else as_of.date()
        if driver in suspended:
            bound = min(bound, suspended[driver])
        n = (bound - first).days
        if 0 < n < 3650:
            for d in range(n):
                gross[(driver, first + timedelta(days=d))] += Decimal(str(rate))
    monthly = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0)])
    for (driver, day), rate in gross.items():
        s = kept.get((driver, day), 0)
        cut = Decimal(0) if s == 0 else min(rate, rate * s * Decimal("0.05"))
        m = monthly[(driver, day.strftime("%Y-%m"))]
        m[0] += rate
        m[1] += cut
        m[2] += rate - cut
    cents = Decimal("0.01")
    expected = sorted((d, m, float(v[0].quantize(cents, ROUND_HALF_UP)), float(v[1].quantize(cents, ROUND_HALF_UP)),
                       float(v[2].quantize(cents, ROUND_HALF_UP))) for (d, m), v in monthly.items())

    config = FleetConfig(as_of=as_of)
    hist = spark.createDataFrame(rows, HIST)
    susp = spark.createDataFrame([(d, s, s.strftime("%Y-%m")) for d, s in suspended.items()],
                                 "driver_id string, suspended_on date, suspended_month string")
    daily = spark.createDataFrame([(d, day.strftime("%Y-%m"), day, s, s, 0) for (d, day), s in kept.items()],
                                  "driver_id string, month string, violation_date date, daily_strike_count bigint, "
                                  "speed_violations bigint, zone_violations bigint")
    paid = safety.payable_assignment_days(hist, susp, config)
    exact = safety.daily_earnings_exact(paid, daily, config)
    got = sorted(tuple(r) for r in safety.driver_monthly_pay(exact).collect())
    assert got == expected
    earnings = safety.driver_daily_earnings(exact)
    assert earnings.filter("daily_deduction < 0 or daily_deduction > daily_rate").count() == 0
