from datetime import date, datetime

from convoy.config import FleetConfig
from convoy.plans import  safety

VIOL = "driver_id string, violation_date date, strike_flag int, speed_violation_flag int, zone_violation_flag int"
HIST = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double, region string, " \
       "status string, ingestion_time timestamp"


def _mart(spark, strikes, history, as_of):
    config = FleetConfig(as_of=as_of)
    viol = spark.createDataFrame([(d, day, 1, 1, 0) for d, day, n in strikes for _ in range(n)], VIOL)
    daily = safety.daily_driver_strikes(viol)
    susp = safety.driver_suspensions(safety.running_monthly_strikes(daily), config)
    kept = safety.strikes_until_suspension(daily, susp)
    hist = spark.createDataFrame(history, HIST)
    exact = safety.daily_earnings_exact(safety.payable_assignment_days(hist, susp, config), kept, config)
    status = safety.driver_safety_status(safety.driver_monthly_pay(exact), safety.monthly_strike_totals(kept), susp)
    return status, susp, hist


def test_worked_pay_example(spark):
    history = [("AB12CD34", "DRV_0001", datetime(2024, 1, 1), None, 1000.0, "North", "IN-TRANSIT", None)]
    strikes = [("DRV_0001", date(2024, 1, 3), 2), ("DRV_0001", date(2024, 1, 6), 8), ("DRV_0001", date(2024, 1, 9), 1)]
    status, susp, _ = _mart(spark, strikes, history, datetime(2024, 2, 1))
    assert [(r.suspended_on, r.suspended_month) for r in susp.collect()] == [(date(2024, 1, 6), "2024-01")]
    row = status.collect()[0]
    assert (row.base_rate, row.strike_count, row.total_deduction_amount, row.current_adjusted_rate, row.status) == (
        5000.0, 10, 100.0, 4900.0, "SUSPENDED")


def test_months_never_add_up(spark):
    history = [("AB12CD34", "DRV_0001", datetime(2024, 1, 1), None, 1000.0, "North", "IN-TRANSIT", None)]
    strikes = [("DRV_0001", date(2024, 1, 20), 9), ("DRV_0001", date(2024, 2, 5), 9)]
    status, susp, _ = _mart(spark, strikes, history, datetime(2024, 3, 1))
    assert susp.count() == 0
    assert {r.status for r in status.collect()} == {"ACTIVE"}


def test_reports(spark):
    status = spark.createDataFrame([("DRV_0001", "2024-01", 10, 4900.0), (None, None, None, None)],
                                   "driver_id string, month string, strike_count bigint, current_adjusted_rate double")
    texts = [r.report_text for r in safety.render_report(status).collect()]
    assert texts[0] == "Driver ID: DRV_0001\nMonth: 2024-01\nStrike Count: 10\nCurrent Adjusted Rate: 4900.0"
    assert texts[1] == "Driver ID: N/A\nMonth: N/A\nStrike Count: 0\nCurrent Adjusted Rate: 0"
