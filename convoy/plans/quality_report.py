"""Data-quality summaries across the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.config import SENTINELS, VEHICLE_SENTINELS
from convoy.functions.text import clean_text


def quarantine_reason_counts(rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per (feed, whole reason text)."""
    parts = [df.select(F.lit(feed).alias("feed"), "corruption_reason") for feed, df in rejects.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed", "corruption_reason").agg(F.count(F.lit(1)).alias("row_count"))


def cleaning_stage_counts(inputs: dict[str, DataFrame], rejects: dict[str, DataFrame],
                          outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows read, quarantined and kept per feed, gathered into one frame of one aggregate per table."""
    parts = []
    for feed in inputs:
        parts.append(inputs[feed].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(feed).alias("feed"), F.lit("input_rows").alias("stage"), "n"))
        parts.append(rejects[feed].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(feed).alias("feed"), F.lit("rejected_rows").alias("stage"), "n"))
        parts.append(outputs[feed].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(feed).alias("feed"), F.lit("output_rows").alias("stage"), "n"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    pivoted = union.groupBy("feed").pivot("stage", ["input_rows", "rejected_rows", "output_rows"]).agg(F.first("n"))
    return pivoted.select("feed", *[F.col(c).cast("long").alias(c) for c in ("input_rows", "rejected_rows",
                                                                             "output_rows")])


def duplicate_keys_report(vehicle_feed: DataFrame, fuel_feed: DataFrame, zone_records: DataFrame) -> DataFrame:
    """Keys held by two or more rows: per file for vehicles and fuel, over all records for zones."""
    vehicles = vehicle_feed.select(F.lit("vehicles").alias("feed"), "source_file",
                                   F.upper(clean_text("vin", VEHICLE_SENTINELS)).alias("dup_key"))
    fuel = fuel_feed.select(F.lit("fuel").alias("feed"), "source_file",
                            clean_text("transaction_id", SENTINELS).alias("dup_key"))
    zones = zone_records.select(F.lit("zones").alias("feed"), F.lit(None).cast("string").alias("source_file"),
                                F.upper(clean_text("zone_name", VEHICLE_SENTINELS)).alias("dup_key"))
    keys = vehicles.unionByName(fuel).unionByName(zones)
    counted = keys.groupBy("feed", "source_file", "dup_key").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter(F.col("row_count") >= 2)


def orphan_vin_rows(fuel_rejects: DataFrame, assignment_checks: DataFrame) -> DataFrame:
    """Rows failing only on registry membership, per (feed, upper-cased VIN)."""
    reason = "VIN Not Found in Vehicle Registry"
    fuel = fuel_rejects.filter(F.col("corruption_reason") == reason).select(
        F.lit("fuel").alias("feed"), F.upper(F.trim("vin")).alias("vin"))
    assignments = assignment_checks.filter(F.col("reason") == reason).select(F.lit("assignments").alias("feed"),
                                                                             "vin")
    return fuel.unionByName(assignments).groupBy("feed", "vin").agg(F.count(F.lit(1)).alias("row_count"))
