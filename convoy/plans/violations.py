"""Violation events: every clean ping flagged for speeding and for each restricted zone it lies in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.functions.parse import month_of
from convoy.operators.geo import exclude_zones, with_zones


def active_zones(telemetry: DataFrame, zones: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pings with the names of the ``zones`` around them, but for the blocked ones."""
    return with_zones(telemetry, exclude_zones(zones, config.blocked_zones), config.grid_levels, config.grid_max_cells)


def geofence_hit_rows(telemetry: DataFrame, zones: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row for every ping inside every zone."""
    around = with_zones(telemetry.select("vin", "event_timestamp", "driver_id", "lat", "long"), zones, config.grid_levels, config.grid_max_cells)
    return around.withColumn("zone_name", F.explode("zones")).drop("zones")


def violation_flags(df: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    speeding = F.when(F.col("speed") > config.speed_limit, 1).otherwise(0)
    in_zone = F.when(F.col("zone_name").isNotNull(), 1).otherwise(0)
    return df.withColumns({
        "speed_violation_flag": speeding,
        "zone_violation_flag": in_zone,
    }).withColumn("strike_flag", F.greatest("speed_violation_flag", "zone_violation_flag"))


def violation_events(telemetry: DataFrame, zones: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (ping, containing zone), and one row with no zone for a ping in none."""
    rows = active_zones(telemetry, zones, config).withColumn("zone_name", F.explode_outer("zones"))
    flagged = violation_flags(rows, config)
    return flagged.select(
        "driver_id", "vin", "event_timestamp",
        F.to_date("event_timestamp").alias("violation_date"), month_of("event_timestamp").alias("month"),
        "speed", "lat", "long", "speed_violation_flag", "zone_violation_flag", "strike_flag", "zone_name",
        F.lit(config.as_of).cast("timestamp").alias("ingestion_time"))


def ping_zone_first(telemetry: DataFrame, zones: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per ping: the smallest containing zone name and how many zones contain it."""
    return active_zones(telemetry.select("vin", "event_timestamp", "driver_id", "lat", "long"), zones, config).select(
        "vin", "event_timestamp", "driver_id", F.array_min("zones").alias("zone_name"), F.size("zones").cast("long").alias("zone_count"))


def zone_violation_summary(violations: DataFrame) -> DataFrame:
    inside = violations.filter(F.col("zone_name").isNotNull())
    return inside.groupBy("zone_name", "month").agg(
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("vin").alias("vehicles"),
        F.countDistinct("driver_id").alias("drivers"),
        F.sum("speed_violation_flag").cast("long").alias("speeding"))


def attach_current_rate(pings: DataFrame, current: DataFrame) -> DataFrame:
    """Each ping with its vehicle's current daily rate (from the latest open assignment).

    The same rate serves every ping of the vehicle, whatever its time: this is
    not an as-of lookup.  ``current`` holds one row per vehicle.
    """
    return pings.join(current.select("vin", "daily_rate"), "vin", "left")
