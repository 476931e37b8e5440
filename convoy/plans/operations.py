"""Operational views for fleet managers: regional utilisation, speeding streaks and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.functions.parse import month_of
from convoy.operators.ranges import with_running_total


def fleet_utilization_by_region(history: DataFrame, registry: DataFrame,
                                config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Booked vehicle-days per region, model and month of the calendar year.

    A booking counts for a day when it is active at that day's end (it starts
    before the next midnight and ends at or after it), as in the daily fleet
    series.  Days are counted by a sweep: +1 on a booking's first day and -1
    after its last, a running sum per (region, model) over change days, and each
    count spread over the days until the next change, so the work grows with the
    bookings, not bookings x days.  ``vehicles`` counts distinct vehicles with a
    booked day in the month.
    """
    start, end = F.lit(config.calendar_start), F.lit(config.calendar_end)
    rows = history.join(registry.select("vin", "model"), "vin").select("vin", "region", "model", "start_date",
                                                                       "end_date")
    first = F.greatest(F.to_date("start_date"), start)
    last = F.least(F.coalesce(F.date_sub(F.to_date("end_date"), 1), end), end)
    spans = rows.select("vin", "region", "model", first.alias("_first"), last.alias("_last")).filter(
        F.col("_first") <= F.col("_last"))
    keys = ["region", "model"]
    deltas = spans.select(*keys, F.col("_first").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.select(*keys, F.date_add("_last", 1).alias("day"), F.lit(-1).alias("delta")))
    per_day = deltas.groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*keys).orderBy("day")
    running = per_day.withColumns({
        "active": F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_next": F.lead("day").over(w)})
    days = running.filter((F.col("active") > 0) & (F.col("day") <= end)).withColumn(
        "d", F.explode(F.sequence(F.col("day"), F.least(F.date_sub(F.coalesce("_next", F.date_add(end, 1)), 1), end))))
    booked = days.groupBy(*keys, month_of("d").alias("month")).agg(F.sum("active").cast("long").alias("booked_days"))
    months = spans.select("vin", *keys, F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"),
                                                             F.expr("interval 1 month"))).alias("m"))
    vehicles = months.groupBy(*keys, month_of("m").alias("month")).agg(F.countDistinct("vin").alias("vehicles"))
    # Bookings without a region are a group of their own.
    same = [booked[c].eqNullSafe(vehicles[c]) for c in (*keys, "month")]
    return booked.join(vehicles, same).select(*[booked[c] for c in (*keys, "month")], "booked_days", "vehicles")


def driver_speeding_streaks(telemetry: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Maximal runs of consecutive speeding pings per driver and day (gaps and islands).

    Pings of a driver-day are ordered by time; a streak is a run of pings over
    the speed limit with no slower (or speedless) ping between them.  The
    window sees one driver-day at a time; Spark sorts and spills it, so a busy
    driver-day never has to fit in memory.
    """
    w = Window.partitionBy("driver_id", "event_date").orderBy("event_timestamp", "vin")
    fast = F.coalesce(F.col("speed") > config.speed_limit, F.lit(False))
    ranked = telemetry.select("driver_id", "vin", "event_timestamp", "event_date", "speed", fast.alias("_fast")) \
        .withColumn("_n", F.row_number().over(w)) \
        .withColumn("_nf", F.row_number().over(Window.partitionBy("driver_id", "event_date", "_fast")
                                                .orderBy("event_timestamp", "vin")))
    runs = ranked.filter("_fast").withColumn("_island", F.col("_n") - F.col("_nf"))
    return runs.groupBy("driver_id", "event_date", "_island").agg(
        F.min("event_timestamp").alias("streak_start"), F.max("event_timestamp").alias("streak_end"),
        F.count(F.lit(1)).alias("pings"), F.max("speed").alias("max_speed"),
        F.countDistinct("vin").alias("vehicles")).drop("_island")


def driver_double_bookings(history: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stretches of time in which a driver holds two or more vehicles without a break.

    A sweep over the instants at which a driver's bookings start and end counts
    the vehicles held after each; open bookings last until ``config.as_of``.
    A stretch runs from the instant at which the count reaches two to the one at
    which it falls below.  Bookings of one vehicle never overlap, so each counts
    for a vehicle of its own.
    """
    held = history.select("vin", "driver_id", "start_date", F.coalesce("end_date", F.lit(config.as_of).cast("timestamp")).alias("end_date"))
    held = held.filter(F.col("start_date") < F.col("end_date"))
    changes = held.select("driver_id", F.col("start_date").alias("at"), F.lit(1).alias("change")).unionByName(
        held.select("driver_id", F.col("end_date").alias("at"), F.lit(-1).alias("change")))
    instants = changes.groupBy("driver_id", "at").agg(F.sum("change").alias("change"))
    counted = with_running_total(instants, ["driver_id"], ["at"], "change", "vehicles")
    before = F.col("vehicles") - F.col("change")
    inside = counted.withColumn("starts", F.when((F.col("vehicles") >= 2) & (before < 2), 1).otherwise(0)).filter(
        (F.col("vehicles") >= 2) | (before >= 2))
    numbered = with_running_total(inside, ["driver_id"], ["at"], "starts", "stretch")
    stretches = numbered.groupBy("driver_id", "stretch").agg(F.min("at").alias("from_time"), F.max("at").alias("to_time"),
                                                             F.max("vehicles").alias("max_vehicles"))
    # Bookings and stretches meet by year, so a driver with many of both doesn't compare them all.
    years = lambda a, b: F.explode(F.sequence(F.year(a), F.year(b)))
    pairs = stretches.withColumn("year", years("from_time", "to_time")).join(held.withColumn("year", years("start_date", "end_date")), ["driver_id", "year"])
    overlaps = (F.col("start_date") < F.col("to_time")) & (F.col("end_date") > F.col("from_time"))
    return pairs.filter(overlaps).groupBy("driver_id", "from_time", "to_time", "max_vehicles").agg(
        F.sort_array(F.collect_set("vin")).alias("vins"))
