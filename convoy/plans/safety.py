"""Driver safety and pay: strikes, suspensions, paid days, deductions and the monthly mart.

Strikes are summed per driver and day, accumulated within each month, and a
driver is suspended for good on the first day the running count reaches the
threshold.  Pay comes from expanding assignments into paid days (stopping at
the suspension or processing date); each strike that day deducts a share of
the day's pay.  Money is summed in decimals and rounded once per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.functions.parse import format_plain_decimal, month_of
from convoy.operators.intervals import expand_days

MONEY = "decimal(20,2)"
SUSPENDED = "SUSPENDED"
ACTIVE = "ACTIVE"


def daily_driver_strikes(violations: DataFrame) -> DataFrame:
    return violations.groupBy("driver_id", "violation_date").agg(
        F.sum("strike_flag").cast("long").alias("daily_strike_count"),
        F.sum("speed_violation_flag").cast("long").alias("speed_violations"),
        F.sum("zone_violation_flag").cast("long").alias("zone_violations"),
    ).select("driver_id", month_of("violation_date").alias("month"), "violation_date", "daily_strike_count",
             "speed_violations", "zone_violations")


def running_monthly_strikes(daily: DataFrame) -> DataFrame:
    """Running total per driver within each month; the window sees one row per driver-day."""
    w = (Window.partitionBy("driver_id", "month").orderBy("violation_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("driver_id", "month", "violation_date", "daily_strike_count",
                        F.sum("daily_strike_count").over(w).cast("long").alias("running_strike_count"))


def driver_suspensions(running: DataFrame, config: FleetConfig = DEFAULT_CONFIG, threshold: Column | None = None) -> DataFrame:
    """The day on which each driver reached the strike threshold: that of ``config``, or one given for each row."""
    reached = running.filter(F.col("running_strike_count") >= (config.strike_threshold if threshold is None else threshold))
    first = reached.groupBy("driver_id").agg(F.min("violation_date").alias("suspended_on"))
    return first.select("driver_id", "suspended_on", month_of("suspended_on").alias("suspended_month"))


def strikes_until_suspension(daily: DataFrame, suspensions: DataFrame) -> DataFrame:
    """Daily strikes, keeping for suspended drivers only days up to and including the suspension day."""
    joined = daily.join(suspensions.select("driver_id", "suspended_on"), "driver_id", "left")
    kept = joined.filter(F.col("suspended_on").isNull() | (F.col("violation_date") <= F.col("suspended_on")))
    return kept.drop("suspended_on")


def monthly_strike_totals(kept_daily: DataFrame) -> DataFrame:
    return kept_daily.groupBy("driver_id", "month").agg(
        F.sum("daily_strike_count").cast("long").alias("strike_count"),
        F.sum("speed_violations").cast("long").alias("speed_violations"),
        F.sum("zone_violations").cast("long").alias("zone_violations"))


def payable_assignment_days(history: DataFrame, suspensions: DataFrame,
                            config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per assignment and paid day; the end day and the suspension day are unpaid.

    Suspensions are joined before exploding, so the expansion is bounded by
    ``max_paid_days`` rows per assignment.
    """
    rows = history.filter(F.col("driver_id").isNotNull() & F.col("start_date").isNotNull())
    joined = rows.join(suspensions.select("driver_id", "suspended_on"), "driver_id", "left")
    first = F.to_date("start_date")
    bound = F.coalesce(F.to_date("end_date"), F.lit(config.as_of_date))
    bound = F.when(F.col("suspended_on").isNotNull(), F.least(bound, F.col("suspended_on"))).otherwise(bound)
    spans = joined.withColumns({"_first": first, "_bound": bound}).withColumn(
        "_days", F.datediff("_bound", "_first"))
    payable = spans.filter((F.col("_days") > 0) & (F.col("_days") < config.max_paid_days))
    days = expand_days(payable, "_first", "_bound", "driven_date")
    return days.select("driver_id", "vin", "start_date", "driven_date", month_of("driven_date").alias("month"),
                       "daily_rate")


def daily_deduction(rate: Column, strikes: Column, share: str = "0.05") -> Column:
    """min(rate, rate x strikes x share) in exact decimals; 0 without strikes."""
    exact = rate.cast("decimal(38,6)")
    cut = (rate * strikes.cast("decimal(20,0)") * F.lit(Decimal(share))).cast("decimal(38,6)")
    return F.when(strikes == 0, F.lit(Decimal("0")).cast("decimal(38,6)")).otherwise(F.least(exact, cut))


def daily_earnings_exact(paid_days: DataFrame, kept_daily: DataFrame,
                         config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per driver and paid day, in decimals: gross rate, strikes, deduction and net."""
    gross = paid_days.groupBy("driver_id", "driven_date", "month").agg(
        F.sum(F.col("daily_rate").cast(MONEY)).alias("daily_rate"))
    strikes = kept_daily.select("driver_id", F.col("violation_date").alias("driven_date"), "daily_strike_count")
    joined = gross.join(strikes, ["driver_id", "driven_date"], "left").withColumn(
        "daily_strike_count", F.coalesce("daily_strike_count", F.lit(0)).cast("long"))
    deduction = daily_deduction(F.col("daily_rate"), F.col("daily_strike_count"), config.deduction_per_strike)
    return joined.withColumn("daily_deduction", deduction).withColumn(
        "daily_earning", F.col("daily_rate").cast("decimal(38,6)") - F.col("daily_deduction"))


def driver_daily_earnings(exact: DataFrame) -> DataFrame:
    return exact.select("driver_id", "driven_date", "month", F.col("daily_rate").cast("double").alias("daily_rate"),
                        "daily_strike_count", F.col("daily_deduction").cast("double").alias("daily_deduction"),
                        F.col("daily_earning").cast("double").alias("daily_earning"))


def driver_monthly_pay(exact: DataFrame) -> DataFrame:
    """Monthly sums, each rounded half-up to cents after summing."""
    return exact.groupBy("driver_id", "month").agg(
        F.round(F.sum("daily_rate"), 2).cast("double").alias("base_rate"),
        F.round(F.sum("daily_deduction"), 2).cast("double").alias("total_deduction_amount"),
        F.round(F.sum("daily_earning"), 2).cast("double").alias("current_adjusted_rate"))


def driver_safety_status(monthly_pay: DataFrame, monthly_strikes: DataFrame, suspensions: DataFrame) -> DataFrame:
    """Pay and strikes per driver-month (either side may be missing), with ACTIVE or SUSPENDED status."""
    both = monthly_pay.join(monthly_strikes, ["driver_id", "month"], "full")
    joined = both.join(suspensions.select("driver_id", "suspended_month"), "driver_id", "left")
    status = F.when(F.col("suspended_month").isNotNull() & (F.col("month") >= F.col("suspended_month")),
                    F.lit(SUSPENDED)).otherwise(F.lit(ACTIVE))
    zero = F.lit(0.0)
    return joined.select(
        "driver_id", "month",
        F.coalesce("base_rate", zero).alias("base_rate"),
        F.coalesce("strike_count", F.lit(0)).cast("long").alias("strike_count"),
        F.coalesce("speed_violations", F.lit(0)).cast("long").alias("speed_violations"),
        F.coalesce("zone_violations", F.lit(0)).cast("long").alias("zone_violations"),
        F.coalesce("total_deduction_amount", zero).alias("total_deduction_amount"),
        F.coalesce("current_adjusted_rate", zero).alias("current_adjusted_rate"),
        status.alias("status"))


def safety_policy_trial(violations: DataFrame, history: DataFrame, speed_limits: Sequence[int], strike_thresholds: Sequence[int],
                        config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Suspensions, strikes and pay under every pair of a speed limit and a strike threshold.

    Violations are read once and counted under all limits; only daily sums are
    repeated for each pair.  A driver under one pair is then a driver of their
    own, named by pair and id, and goes through the usual rules.
    """
    pairs = [(limit, threshold) for limit in speed_limits for threshold in strike_thresholds]
    zone = F.col("zone_violation_flag")
    speeding = {n: F.when(F.col("speed") > n, 1).otherwise(0) for n in speed_limits}
    sums = violations.groupBy("driver_id", "violation_date").agg(
        F.sum(zone).alias("zone_violations"), *[F.sum(c).alias(f"_speed_{n}") for n, c in speeding.items()],
        *[F.sum(F.greatest(c, zone)).alias(f"_strikes_{n}") for n, c in speeding.items()])

    def under(limit: int, threshold: int, *values: Column) -> Column:
        return F.struct(F.lit(limit).alias("speed_limit"), F.lit(threshold).alias("strike_threshold"), *values)

    daily = sums.select("driver_id", "violation_date", "zone_violations", F.inline(F.array(*[
        under(n, t, F.col(f"_strikes_{n}").alias("daily_strike_count"), F.col(f"_speed_{n}").alias("speed_violations")) for n, t in pairs])))
    driver = F.struct("speed_limit", "strike_threshold", "driver_id")
    daily = daily.select(driver.alias("driver_id"), month_of("violation_date").alias("month"), "violation_date", "daily_strike_count",
                         "speed_violations", "zone_violations")
    booked = history.filter(F.col("driver_id").isNotNull()).select(
        "vin", "driver_id", "start_date", "end_date", "daily_rate", F.inline(F.array(*[under(n, t) for n, t in pairs]))).withColumn("driver_id", driver)
    suspensions = driver_suspensions(running_monthly_strikes(daily), config, F.col("driver_id.strike_threshold"))
    kept = strikes_until_suspension(daily, suspensions)
    exact = daily_earnings_exact(payable_assignment_days(booked, suspensions, config), kept, config)
    status = driver_safety_status(driver_monthly_pay(exact), monthly_strike_totals(kept), suspensions)
    policy = ["speed_limit", "strike_threshold"]
    money = {"gross_pay": "base_rate", "deductions": "total_deduction_amount", "net_pay": "current_adjusted_rate"}
    totals = status.groupBy(*[F.col("driver_id")[c].alias(c) for c in policy]).agg(
        F.sum("strike_count").alias("strike_count"), *[F.sum(F.col(c).cast(MONEY)).cast("double").alias(name) for name, c in money.items()])
    suspended = suspensions.groupBy(*[F.col("driver_id")[c].alias(c) for c in policy]).agg(F.count(F.lit(1)).alias("suspended_drivers"))
    tried = violations.sparkSession.createDataFrame(pairs, "speed_limit int, strike_threshold int")
    return tried.join(totals, policy, "left").join(suspended, policy, "left").fillna(0).select(
        *policy, "suspended_drivers", "strike_count", *money)


def render_report(status: DataFrame) -> DataFrame:
    """Four lines per driver-month: id, month, strike count and adjusted rate; no final line feed."""
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Driver ID: "), F.coalesce("driver_id", F.lit("N/A"))),
        F.concat(F.lit("Month: "), F.coalesce("month", F.lit("N/A"))),
        F.concat(F.lit("Strike Count: "), F.coalesce(F.col("strike_count").cast("string"), F.lit("0"))),
        F.concat(F.lit("Current Adjusted Rate: "),
                 F.coalesce(format_plain_decimal(F.col("current_adjusted_rate")), F.lit("0"))))
    return status.select("driver_id", "month", text.alias("report_text"))
