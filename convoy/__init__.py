"""convoy: Spark-native cleaning and analytics for truck-fleet data.

The library turns raw fleet feeds (vehicle registry files, driver assignments,
refuelling transactions, maintenance plans, restricted zones and broker
telemetry) into clean silver tables with quarantines, and builds gold marts on
top: violation events, driver safety and pay, asset history, fleet snapshots,
fuel-efficiency audits and monthly driver reports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans and Tungsten runs the work.
"""

from convoy.config import FleetConfig, DEFAULT_CONFIG

__all__ = ["FleetConfig", "DEFAULT_CONFIG"]
