"""Small operators on invented rows."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from convoy.operators import quality
from convoy.operators.intervals import upsert
from convoy.plans import safety, violations
from convoy.plans.telemetry import speed_flag
from convoy.schemas import VEHICLE_REGISTRY


def test_deduction_is_capped_by_the_rate(spark):
    df = spark.createDataFrame([(1000.0, 0), (1000.0, 2), (333.33, 25), (333.33, 1)], "rate double, strikes bigint")
    got = [r[0] for r in df.select(safety.daily_deduction(F.col("rate"), F.col("strikes"))).collect()]
    assert got == [Decimal("0.000000"), Decimal("100.000000"), Decimal("333.330000"), Decimal("16.666500")]


def test_conform_and_row_helpers(spark):
    raw = spark.createDataFrame([("AB12CD34", "Hauler", "2020.0", "Diesel", "14.5", "x"),
                                 ("XY12CD34", None, "2019", "Petrol", "abc", "y")],
                                "vin string, model string, mfg_year string, fuel_type string, base_kmpl string, "
                                "extra string")
    typed = quality.conform(raw, VEHICLE_REGISTRY)
    assert typed.columns == ["vin", "model", "mfg_year", "fuel_type", "base_kmpl"]
    assert [(r.mfg_year, r.base_kmpl) for r in typed.collect()] == [(None, 14.5), (2019, None)]
    assert quality.require_not_null(typed, ["model"]).count() == 1
    counts = {r.fuel_type: r.row_count for r in quality.row_counts(typed, ["fuel_type"]).collect()}
    assert counts == {"Diesel": 1, "Petrol": 1}
    assert [r.vin for r in quality.preview(typed, 1, ["vin"]).collect()] == ["AB12CD34"]


def test_current_rate_is_not_as_of(spark):
    pings = spark.createDataFrame([("AB12CD34", 1), ("AB12CD34", 2), ("ZZ12CD34", 3)], "vin string, n int")
    current = spark.createDataFrame([("AB12CD34", 700.0)], "vin string, daily_rate double")
    got = sorted((r.n, r.daily_rate) for r in violations.attach_current_rate(pings, current).collect())
    assert got == [(1, 700.0), (2, 700.0), (3, None)]


def test_upsert_replaces_rows_with_the_same_key(spark):
    stored, new = (spark.createDataFrame(rows, "k string, v int") for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 2)]))
    assert sorted(map(tuple, upsert(stored, new, ["k"]).collect())) == [("a", 1), ("b", 2), ("c", 2)]
