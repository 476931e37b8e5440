"""The nightly run: clean every feed, rebuild each gold mart in dependency order, write reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from convoy import queries
from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.plans.context import FleetRun
from convoy.sources import storage

SUMMARY_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])

# Marts published to the warehouse database, with their SQL table names.
PUBLISHED = {
    "violation_events": "violation_events",
    "driver_safety_status": "driver_safety_status",
    "fact_asset_history": "vehicle_driver_history",
    "active_fleet_snapshot": "active_fleet_snapshot",
    "fact_fuel_efficiency_audit": "fact_fuel_efficiency_audit",
}

# Tables in dependency order with their layout: (name, query, partition columns, versioned replace).
OUTPUTS = (
    ("vehicle_registry", queries.clean_vehicles, ("mfg_year",), False),
    ("vehicle_quarantine", queries.vehicle_rejects, ("source_file",), False),
    ("restricted_zones", queries.clean_zones, (), True),
    ("zone_quarantine", queries.zone_rejects, (), True),
    ("maintenance_schedules", queries.clean_maintenance, ("service_type",), False),
    ("maintenance_quarantine", queries.maintenance_rejects, ("source_file",), False),
    ("fuel_transactions", queries.clean_fuel, (), True),
    ("fuel_quarantine", queries.fuel_rejects, ("source_file",), False),
    ("vehicle_assignment", queries.clean_assignments, (), True),
    ("assignment_quarantine", queries.assignment_rejects, ("source_file",), False),
    ("telemetry", queries.clean_telemetry, ("month", "speed_flag"), False),
    ("telemetry_quarantine", queries.telemetry_rejects, ("corrupt_date", "corruption_reason"), False),
    ("violation_events", queries.violation_events, ("month",), False),
    ("driver_safety_status", queries.driver_safety_status, ("month",), False),
    ("fact_asset_history", queries.asset_history, (), True),
    ("dim_driver", queries.driver_dimension, (), True),
    ("active_fleet_snapshot", queries.active_fleet_snapshot, ("snapshot_date",), False),
    ("fact_fuel_efficiency_audit", queries.fuel_efficiency_audit, (), True),
)


def replace_driver_dimension(spark: SparkSession, folder: str, warehouse: str, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the driver dimension as the next version of its table, and read it from there."""
    written = storage.replace_table(queries.driver_dimension(spark, folder, config), "{}/dim_driver".format(warehouse.rstrip("/")))
    return storage.read_table(spark, written)


def daily_fleet_refresh(spark: SparkSession, folder: str, warehouse: str, config: FleetConfig = DEFAULT_CONFIG,
                        jdbc: tuple[str, dict[str, str]] | None = None) -> DataFrame:
    """Write every silver table and mart under ``warehouse``, and the driver reports on the first of a month; returns row counts.

    Each table is built once (checkpointed) and then both counted and written,
    so a count never re-runs the job.  Partitioned marts replace only the
    partitions they hold (the fleet snapshot keeps earlier dates).  With
    ``jdbc`` = (url, connection properties) the marts are also published to the
    warehouse database, replacing each table even when the result is empty.
    """
    run = FleetRun.of(spark, folder, config)
    counts = []
    for name, build, by, versioned in OUTPUTS:
        df = build(run.spark, folder, config)
        target = "{}/{}".format(warehouse.rstrip("/"), name)
        if versioned:
            storage.replace_table(df, target)
        elif name == "telemetry_quarantine":
            storage.quarantine_partitioned(df, target, config.as_of_date)
        else:
            storage.replace_partitioned(df, target, by, only_present=(name == "active_fleet_snapshot"))
        if jdbc is not None and name in PUBLISHED:
            storage.publish_jdbc(df, jdbc[0], PUBLISHED[name], jdbc[1])
        counts.append((name, df.count()))
    if config.as_of.day == 1:
        reports = queries.driver_reports(run.spark, folder, config)
        storage.write_keyed_text(reports, "{}/driver_reports".format(warehouse.rstrip("/")), ["month", "driver_id"],
                                 "report_text")
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)
