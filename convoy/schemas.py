"""Declared schemas of the raw feeds and of the clean tables."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


VEHICLE_FEED = _strings("vin", "model", "mfg_year", "fuel_type", "base_kmpl", "source_file")
ASSIGNMENT_FEED = _strings("vin", "driver_id", "start_timestamp", "end_timestamp", "daily_rate", "region",
                           "source_file")
FUEL_FEED = _strings("transaction_id", "vin", "fuel_liters", "odometer_reading", "timestamp", "source_file")
SERVICE_FEED = _strings("vin", "service_date", "service_type", "source_file")
ZONE_FEED = _strings("zone_json", "source_file")
PING_MESSAGES = StructType([
    StructField("msg_offset", LongType()),
    StructField("topic_partition", IntegerType()),
    StructField("msg_time", TimestampType()),
    StructField("value", BinaryType()),
])

# Fields of one telemetry message once decoded.
TELEMETRY_FIELDS = StructType([
    StructField("vin", StringType()),
    StructField("driver_id", StringType()),
    StructField("speed", IntegerType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
    StructField("event_timestamp", StringType()),
])

VEHICLE_REGISTRY = StructType([
    StructField("vin", StringType()),
    StructField("model", StringType()),
    StructField("mfg_year", IntegerType()),
    StructField("fuel_type", StringType()),
    StructField("base_kmpl", DoubleType()),
])

ASSIGNMENT_HISTORY = StructType([
    StructField("vin", StringType()),
    StructField("driver_id", StringType()),
    StructField("start_date", TimestampType()),
    StructField("end_date", TimestampType()),
    StructField("daily_rate", DoubleType()),
    StructField("region", StringType()),
    StructField("status", StringType()),
    StructField("ingestion_time", TimestampType()),
])

FUEL_TABLE = StructType([
    StructField("transaction_id", StringType()),
    StructField("vin", StringType()),
    StructField("fuel_liters", DoubleType()),
    StructField("odometer_reading", DoubleType()),
    StructField("timestamp", TimestampType()),
    StructField("ingestion_time", TimestampType()),
])

MAINTENANCE_TABLE = StructType([
    StructField("vin", StringType()),
    StructField("service_date", DateType()),
    StructField("service_type", StringType()),
    StructField("is_weekend", BooleanType()),
    StructField("is_holiday", BooleanType()),
    StructField("ingestion_time", TimestampType()),
])

ZONE_TABLE = StructType([
    StructField("zone_name", StringType()),
    StructField("min_lat", DoubleType()),
    StructField("max_lat", DoubleType()),
    StructField("min_long", DoubleType()),
    StructField("max_long", DoubleType()),
])

TELEMETRY_TABLE = StructType([
    StructField("vin", StringType()),
    StructField("driver_id", StringType()),
    StructField("speed", IntegerType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
    StructField("event_timestamp", TimestampType()),
    StructField("speed_flag", StringType()),
    StructField("event_date", StringType()),
    StructField("month", StringType()),
])

AUDIT_TABLE = StructType([
    StructField("vin", StringType()),
    StructField("date_key", IntegerType()),
    StructField("model", StringType()),
    StructField("audit_date", DateType()),
    StructField("km_per_liter", FloatType()),
    StructField("baseline_kmpl", FloatType()),
    StructField("status", StringType()),
])

FEEDS = {
    "vehicle_feed": VEHICLE_FEED,
    "assignment_feed": ASSIGNMENT_FEED,
    "fuel_feed": FUEL_FEED,
    "service_feed": SERVICE_FEED,
    "zone_feed": ZONE_FEED,
    "ping_messages": PING_MESSAGES,
}
