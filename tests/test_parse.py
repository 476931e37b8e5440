from datetime import datetime

from pyspark.sql import functions as F

from convoy.functions import parse


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_decimal_comma(spark):
    got = _one(spark, ["500,50", "1,200", "1,200.5", "N/A", "-3.005", "+2", ".5", "1e3"], parse.parse_decimal_comma)
    assert got == [500.5, 1.2, None, None, -3.01, 2.0, 0.5, None]


def test_number_with_units(spark):
    got = _one(spark, ["14 kmpl", "-5", "4.5", "1.2.3", "kmpl", ""], parse.parse_number_with_units)
    assert got == [14.0, 5.0, 4.5, None, None, None]


def test_epoch_seconds(spark):
    got = _one(spark, ["1704067200.0", "1704067200.75", "1721973600000", "tbd", "-100"], parse.parse_epoch_seconds)
    assert got[:2] == [datetime(2024, 1, 1), datetime(2024, 1, 1)]
    assert got[2] is None and got[3] is None
    assert got[4] == datetime(1969, 12, 31, 23, 58, 20)


def test_mixed_fuel_timestamps(spark):
    got = _one(spark, ["2024-01-02T08:00:00+05:30", "2024-01-02", "1704182400", "1704182400000", "02/01/2024",
                       "2024-01-02T08:00:00Z", "2024-01-02 08:00:00.5", "2024-01-02 08:00:00-04:00"],
               parse.parse_mixed_timestamp)
    eight = datetime(2024, 1, 2, 8, 0, 0)
    assert got == [eight, datetime(2024, 1, 2, 7, 0, 0), eight, eight, None, eight, None, eight]


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(4900.0,), (4899.25,), (4899.2,), (12345678.9,), (0.0,)], "x double")
    got = [r[0] for r in df.select(parse.format_plain_decimal(F.col("x"))).collect()]
    assert got == ["4900.0", "4899.25", "4899.2", "12345678.9", "0.0"]
