"""Refuelling transactions: parse, validate, deduplicate ids, enforce the refuel gap, keep registered vehicles.

Each file is cleaned on its own; every window is keyed by ``source_file`` so
all files are cleaned in one pass without mixing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, SENTINELS, FleetConfig
from convoy.functions.parse import parse_decimal_comma, parse_mixed_timestamp, parse_number
from convoy.functions.rules import Rule, add_reason, validate_all
from convoy.functions.text import clean_columns
from convoy.operators.quality import flag_unregistered, pick_first, stamp, tag_first, with_row_id
from convoy.operators.ranges import with_neighbour

FUEL_COLUMNS = ("transaction_id", "vin", "fuel_liters", "odometer_reading", "timestamp")
# Transaction ids: TXN_ and seven digits, case-sensitive.
TXN_PATTERN = r"^TXN_[0-9]{7}\z"
MAX_ODOMETER = 2_000_000
MAX_LITERS = 1000
MIN_LITERS = 1
SWAP_ODOMETER = 1000
DUPLICATE_TXN = "Duplicate Transaction ID"
GAP_REASON = "Refuel gap < 60min"
UNREGISTERED = "VIN Not Found in Vehicle Registry"


def fuel_rows(feed: DataFrame) -> DataFrame:
    df = clean_columns(feed, FUEL_COLUMNS, SENTINELS, prefix="c_")
    return df.withColumns({
        "txn": F.col("c_transaction_id"),
        "vin_u": F.upper("c_vin"),
        "ts": parse_mixed_timestamp("c_timestamp"),
        "liters": parse_decimal_comma("c_fuel_liters"),
        "odometer": parse_number("c_odometer_reading"),
    })


def fuel_rules(config: FleetConfig = DEFAULT_CONFIG) -> list[Rule]:
    txn, vin, ts = F.col("txn"), F.col("vin_u"), F.col("ts")
    liters, odo = F.col("liters"), F.col("odometer")
    return [
        ("Invalid TXN_ID", txn.isNull() | ~txn.rlike(TXN_PATTERN)),
        ("Invalid VIN", vin.isNull() | (F.length(vin) != 8)),
        ("Invalid Timestamp", ts.isNull() | (F.year(ts) < config.fuel_min_year) | (F.year(ts) > config.fuel_max_year)),
        ("Fuel out of range", liters.isNull() | (liters < MIN_LITERS) | (liters > MAX_LITERS)),
        ("Odometer out of range", odo.isNull() | (odo <= 0) | (odo > MAX_ODOMETER)),
        ("Potential Fuel/Odo Swap", (liters > MAX_LITERS) & (odo < SWAP_ODOMETER)),
    ]


def deduplicated_fuel(feed: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with their rule reasons and ``_keep``: the one row kept per (file, transaction id)."""
    checked = with_row_id(fuel_rows(feed).withColumn("corruption_reason", validate_all(fuel_rules(config)))
                          .withColumn("_invalid", F.col("corruption_reason").isNotNull()))
    # Valid rows first, then the parsed values, then the raw texts (NULLs last).
    order = [(c, "asc", True) for c in ("_invalid", "vin_u", "liters", "odometer", "ts", *FUEL_COLUMNS)]
    return tag_first(checked, ["source_file", "txn"], order, "_keep")


def with_refuel_gaps(df: DataFrame) -> DataFrame:
    """``prev_ts`` and ``gap_seconds`` over kept rows with a timestamp, per (file, VIN) by (time, id)."""
    marked = df.withColumn("_in_gap", F.col("_keep") & F.col("ts").isNotNull())
    before = with_neighbour(marked, ["source_file", "vin_u", "_in_gap"], ["ts", "txn"], {"prev_ts": "ts"})
    return (before.withColumn("prev_ts", F.when(F.col("_in_gap"), F.col("prev_ts")))
            .withColumn("gap_seconds", F.unix_seconds(F.col("ts")) - F.unix_seconds(F.col("prev_ts"))))


def assess_fuel(feed: DataFrame, registry: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every fuel row with its final reason (NULL when accepted)."""
    gaps = with_refuel_gaps(deduplicated_fuel(feed, config))
    too_close = F.col("_in_gap") & (F.col("gap_seconds") < config.refuel_gap_seconds)
    reason = F.when(F.col("_keep"), add_reason(F.col("corruption_reason"), too_close, GAP_REASON)).otherwise(
        F.lit(DUPLICATE_TXN))
    tagged = gaps.withColumn("corruption_reason", reason)
    return flag_unregistered(tagged, registry, "vin_u", "corruption_reason", UNREGISTERED)


def clean_fuel(feed: DataFrame, registry: DataFrame,
               config: FleetConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(one row per accepted transaction id, earliest file first; rejects with raw columns)."""
    assessed = assess_fuel(feed, registry, config)
    accepted = assessed.filter(F.col("corruption_reason").isNull())
    slim = accepted.select("txn", "source_file", "vin_u", "liters", "odometer", "ts")
    first = pick_first(slim, ["txn"], [("source_file", "asc", True)])
    clean = stamp(first.select(
        F.col("txn").alias("transaction_id"), F.col("vin_u").alias("vin"), F.col("liters").alias("fuel_liters"),
        F.col("odometer").alias("odometer_reading"), F.col("ts").alias("timestamp")), "ingestion_time", config.as_of)
    rejects = assessed.filter(F.col("corruption_reason").isNotNull()).select(*FUEL_COLUMNS, "source_file",
                                                                        "corruption_reason")
    return clean, rejects


def refuel_gap_violations(feed: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    gaps = with_refuel_gaps(deduplicated_fuel(feed, config))
    hit = gaps.filter(F.col("_in_gap") & (F.col("gap_seconds") < config.refuel_gap_seconds))
    return hit.select("source_file", F.col("txn").alias("transaction_id"), F.col("vin_u").alias("vin"),
                      F.col("ts").alias("timestamp"), F.col("prev_ts").alias("prev_timestamp"),
                      (F.col("gap_seconds") / 60.0).alias("gap_minutes"))


def parse_fuel_timestamps(feed: DataFrame) -> DataFrame:
    texts = fuel_rows(feed).filter(F.col("c_timestamp").isNotNull()).select(F.col("c_timestamp").alias("raw_text"))
    return texts.distinct().select("raw_text", parse_mixed_timestamp("raw_text").alias("parsed"))
