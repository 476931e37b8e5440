"""Vehicle-driver assignment history (slowly changing, type 2).

A file's bookings are parsed and checked row by row, checked against the
vehicle registry, and contested: a booking that overlaps a higher-rate booking
of another driver for the same vehicle in the same file loses.  The survivors
are upserted into the history left by earlier files, and each vehicle's
bookings are re-aligned into a gapless chain.  Files are folded in name order
because alignment removes rows for good, so the result depends on the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, SENTINELS, FleetConfig
from convoy.functions.parse import parse_decimal_comma, parse_epoch_seconds
from convoy.functions.rules import Rule, validate_all
from convoy.functions.text import clean_columns
from convoy.operators.chain_fold import CHAIN_END_SCHEMA, find_chain_ends
from convoy.operators.intervals import (alignment_removes, latest_version, open_assignments, overlap_losers, scd2_align,
                                        status_of)
from convoy.operators.quality import flag_unregistered, pick_first, split_by_keys
from convoy.operators.ranges import with_neighbour
from convoy.session import materialize

RAW_COLUMNS = ("vin", "driver_id", "start_timestamp", "end_timestamp", "daily_rate")
BOOKING_KEY = ("vin", "driver_id", "start_date")
FILE_BOOKING_KEY = ("source_file",) + BOOKING_KEY
# Driver ids: DRV_ and four digits, case-sensitive.
DRIVER_PATTERN = r"^DRV_[0-9]{4}\z"
UNREGISTERED = "VIN Not Found in Vehicle Registry"
OVERLAP_LOSER = "Duplicate VIN Interval – Lower Rate Driver Rejected"
MISALIGNED = "End Date before Start after SCD2 alignment"


def assignment_rules(config: FleetConfig = DEFAULT_CONFIG) -> list[Rule]:
    vin, driver, start, rate = F.col("vin"), F.col("driver_id"), F.col("start_date"), F.col("daily_rate")
    return [
        ("Invalid VIN", vin.isNull() | (F.length(vin) != 8)),
        ("Invalid Driver ID", driver.isNull() | ~driver.rlike(DRIVER_PATTERN)),
        ("Invalid Start Time", start.isNull() | (start < F.lit(config.min_start).cast("timestamp"))),
        ("Rate Out of Range", rate.isNull() | (rate < config.min_rate) | (rate > config.max_rate)),
    ]


def parsed_bookings(feed: DataFrame) -> DataFrame:
    """Raw columns (``raw_*``) next to the parsed booking columns."""
    raw = feed.select(*[F.col(c).alias("raw_" + c) for c in RAW_COLUMNS], "region", "source_file")
    cleaned = clean_columns(raw, ["raw_" + c for c in RAW_COLUMNS] + ["region"], SENTINELS, prefix="c_")
    return cleaned.select(
        *["raw_" + c for c in RAW_COLUMNS], "source_file",
        F.upper("c_raw_vin").alias("vin"),
        F.col("c_raw_driver_id").alias("driver_id"),
        parse_epoch_seconds("c_raw_start_timestamp").alias("start_date"),
        parse_epoch_seconds("c_raw_end_timestamp").alias("end_date"),
        parse_decimal_comma("c_raw_daily_rate").alias("daily_rate"),
        F.col("c_region").alias("region"),
    )


def checked_bookings(feed: DataFrame, registry: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every booking row with its first-stage reason: row rules, then registry membership."""
    rows = parsed_bookings(feed).withColumn("reason", validate_all(assignment_rules(config)))
    return flag_unregistered(rows, registry, "vin", "reason", UNREGISTERED)


def assignment_row_checks(checked: DataFrame) -> DataFrame:
    return checked.select("source_file", "vin", "driver_id", "start_date", "end_date", "daily_rate", "region",
                          "reason")


def candidates(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def file_overlap_losers(checked: DataFrame) -> DataFrame:
    """(source_file, vin, driver_id, start_date) of bookings beaten within their own file."""
    return overlap_losers(candidates(checked), ["source_file", "vin"], FILE_BOOKING_KEY)


def contest_winners(checked: DataFrame, losers: DataFrame) -> DataFrame:
    """Candidates whose key did not lose in its file."""
    return split_by_keys(candidates(checked), losers, FILE_BOOKING_KEY)[0]


def per_file_choice(df: DataFrame) -> DataFrame:
    """One row per key within each file: highest rate, then smallest end, then region."""
    order = [("daily_rate", "desc", True), ("end_date", "asc", True), ("region", "asc", True)]
    return pick_first(df, list(FILE_BOOKING_KEY), order)


def assignment_upsert(winners: DataFrame) -> DataFrame:
    """Latest version of each booking key across files, before alignment."""
    order = [F.col("source_file").desc(), F.col("daily_rate").desc(), F.col("end_date").asc_nulls_last(),
             F.col("region").asc_nulls_last()]
    latest = latest_version(winners, list(BOOKING_KEY), order)
    return latest.select(*BOOKING_KEY, "end_date", "daily_rate", "region", "source_file")


def assignment_scd2_align(upserted: DataFrame) -> DataFrame:
    """One-batch alignment of the upserted bookings into a gapless chain per vehicle."""
    aligned = scd2_align(upserted)
    kept = aligned.filter(~alignment_removes())
    return kept.select(*BOOKING_KEY, F.col("aligned_end").alias("end_date"), "daily_rate", "region",
                       status_of(F.col("aligned_end")).alias("status"))


STATE_COLUMNS = BOOKING_KEY + ("end_date", "daily_rate", "region", "source_file") + tuple(
    "raw_" + c for c in RAW_COLUMNS)


def chain_ends(rows: DataFrame) -> DataFrame:
    """The bookings that are cut for ending before they start, and the last booking of the vehicles that have such.

    Each file can cut one booking of a vehicle at most, so the latest starts
    of every file, one more than there are files, hold all that ever stand
    last.  What one vehicle hands to one task grows with its files and not
    with its bookings.
    """
    early = rows.filter((F.col("fold_key") != "") & (F.col("end_date") <= F.col("start_date"))).select("vin").distinct()
    affected = materialize(rows.join(early, "vin", "left_semi"))
    files = affected.select("fold_key").distinct().count()
    latest = F.dense_rank().over(Window.partitionBy("vin", "fold_key").orderBy(F.col("start_date").desc()))
    starts = affected.select("vin", "fold_key", "start_date").withColumn("_latest", latest).filter(F.col("_latest") <= files + 1)
    last = affected.join(starts.select("vin", "start_date").distinct(), ["vin", "start_date"], "left_semi")
    found = last.select("vin", "driver_id", F.unix_seconds("start_date").alias("start_s"), F.unix_seconds("end_date").cast("double").alias("end_s"),
                        "daily_rate", "fold_key").groupBy("vin").applyInPandas(find_chain_ends, CHAIN_END_SCHEMA)
    return found.select("vin", "driver_id", F.timestamp_seconds("start_s").alias("start_date"), "fold_key", "is_cut",
                        F.timestamp_seconds(F.col("last_end_s").cast("long")).alias("last_end"))


def _contest(bookings: Column, row_type: str) -> Column:
    """Fold the bookings of one vehicle and start, sorted by (file, rate, driver): the one kept and all that are removed.

    A later file's booking replaces the same driver's; otherwise the higher
    (rate, driver) stays.  A booking marked as cut takes the start with it.
    """
    def step(state: Column, row: Column) -> Column:
        kept = state["kept"]
        free = kept.isNull() | (kept["driver_id"] == row["driver_id"])
        wins = free | (F.struct(row["daily_rate"], row["driver_id"]) > F.struct(kept["daily_rate"], kept["driver_id"]))
        # The loser may yet be replaced by its driver's booking of the same file; then it isn't removed but outdated.
        loser = F.when(~free, F.when(wins, kept).otherwise(row))
        outdated = F.exists(bookings, lambda b: (b["fold_key"] == row["fold_key"]) & (b["driver_id"] == loser["driver_id"])
                            & (b["fold_key"] > loser["fold_key"]))
        gone = F.filter(F.array(F.when(~outdated, loser), F.when(row["is_cut"], row)), lambda b: b.isNotNull())
        after = F.when(~row["is_cut"], F.when(wins, row).otherwise(kept))
        return F.struct(after.alias("kept"), F.concat(state["removed"], gone).alias("removed"))

    nothing = F.struct(F.lit(None).cast(row_type).alias("kept"), F.array().cast(f"array<{row_type}>").alias("removed"))
    return F.aggregate(bookings, nothing, step)


def fold_bookings(chosen: DataFrame, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fold each file's chosen bookings into the history, files in name order: (final chain, rows removed at alignment).

    With every file, a vehicle's bookings are aligned again: each ends where
    the next one starts, and those left without any time go for good.  So
    bookings compete only with others of the same vehicle and start, and are
    folded by these; a vehicle's whole history is never in one task.  What
    links different starts are the last booking of a chain (:func:`chain_ends`)
    and, at the end, the start of the next one.
    """
    rows = chosen.select(*STATE_COLUMNS).withColumn("fold_key", F.col("source_file"))
    if history is not None:
        rows = history.select(*STATE_COLUMNS).withColumn("fold_key", F.lit("")).unionByName(rows)
    rows = materialize(rows)
    key = [*BOOKING_KEY, "fold_key"]
    marked = rows.join(chain_ends(rows), key, "left").withColumn(
        "end_date", F.when(F.col("is_cut") == F.lit(False), F.col("last_end")).otherwise(F.col("end_date")))
    first = ["fold_key", "daily_rate", "driver_id"]
    row = F.struct(*first, *[c for c in STATE_COLUMNS if c not in first], F.coalesce("is_cut", F.lit(False)).alias("is_cut"))
    by_start = marked.groupBy(F.col("vin").alias("_vin"), F.col("start_date").alias("_start")).agg(
        F.sort_array(F.collect_list(row)).alias("bookings"))
    row_type = by_start.schema["bookings"].dataType.elementType.simpleString()
    folded = materialize(by_start.select(_contest(F.col("bookings"), row_type).alias("f")).select("f.*"))
    removed = folded.select(F.explode("removed").alias("b")).select(*["b." + c for c in STATE_COLUMNS])
    kept = folded.filter(F.col("kept").isNotNull()).select(*["kept." + c for c in STATE_COLUMNS])
    chain = with_neighbour(kept, ["vin"], ["start_date"], {"next_start": "start_date"}, ahead=True)
    return chain.withColumn("end_date", F.coalesce("next_start", "end_date")).drop("next_start"), removed


def history_table(state: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    return state.select(*BOOKING_KEY, "end_date", "daily_rate", "region", status_of(F.col("end_date")).alias("status"),
                        F.lit(config.as_of).cast("timestamp").alias("ingestion_time"))


def reject_rows(checked: DataFrame, losers: DataFrame, removed: DataFrame) -> DataFrame:
    """Quarantine rows: first-stage reasons, overlap losers, and rows removed at alignment."""
    raw = ["raw_" + c for c in RAW_COLUMNS]
    first = checked.filter(F.col("reason").isNotNull()).select(*raw, "source_file",
                                                              F.col("reason").alias("corruption_reason"))
    lost = split_by_keys(candidates(checked), losers, FILE_BOOKING_KEY)[1].select(
        *raw, "source_file", F.lit(OVERLAP_LOSER).alias("corruption_reason"))
    misaligned = removed.select(*raw, "source_file", F.lit(MISALIGNED).alias("corruption_reason"))
    out = first.unionByName(lost).unionByName(misaligned)
    return out.select(*[F.col("raw_" + c).alias(c) for c in RAW_COLUMNS], "source_file", "corruption_reason")


def clean_assignments(feed: DataFrame, registry: DataFrame, config: FleetConfig = DEFAULT_CONFIG,
                      history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The assignment history after every file, and the quarantine of the whole run."""
    checked = materialize(checked_bookings(feed, registry, config))
    losers = materialize(file_overlap_losers(checked))
    chosen = materialize(per_file_choice(contest_winners(checked, losers)))
    state, removed = fold_bookings(chosen, history)
    return history_table(state, config), reject_rows(checked, losers, removed)


def latest_open_assignment(history: DataFrame) -> DataFrame:
    """Each vehicle's open booking with the latest start (ties: smallest driver id)."""
    open_rows = open_assignments(history, by="status")
    slim = open_rows.select("vin", "driver_id", "start_date", "daily_rate")
    return pick_first(slim, ["vin"], [("start_date", "desc", True), ("driver_id", "asc", True)])


def parse_epoch_times(feed: DataFrame) -> DataFrame:
    texts = feed.select(F.explode(F.array("start_timestamp", "end_timestamp")).alias("t"))
    cleaned = clean_columns(texts, ["t"], SENTINELS, prefix="c_").filter(F.col("c_t").isNotNull())
    distinct = cleaned.select(F.col("c_t").alias("raw_text")).distinct()
    return distinct.select("raw_text", parse_epoch_seconds("raw_text").alias("parsed"))


def parse_decimal_comma_values(assignment_feed: DataFrame, fuel_feed: DataFrame) -> DataFrame:
    texts = assignment_feed.select(F.col("daily_rate").alias("t")).unionByName(
        fuel_feed.select(F.col("fuel_liters").alias("t")))
    cleaned = clean_columns(texts, ["t"], SENTINELS, prefix="c_").filter(F.col("c_t").isNotNull())
    distinct = cleaned.select(F.col("c_t").alias("raw_text")).distinct()
    return distinct.select("raw_text", parse_decimal_comma("raw_text").alias("value"))


# Statement (DuckDB dialect) of what parse_epoch_times over the assignment_feed table returns.
EPOCH_TIMES_SQL = r"""
WITH t AS (SELECT unnest([start_timestamp, end_timestamp]) AS x FROM assignment_feed),
c AS (SELECT DISTINCT trim(x) AS raw_text FROM t
      WHERE x IS NOT NULL AND lower(trim(x)) NOT IN ('', 'null', 'n/a', 'nan', 'none')),
s AS (SELECT raw_text, TRY_CAST(split_part(raw_text, '.', 1) AS BIGINT) AS secs FROM c)
SELECT raw_text,
       CASE WHEN secs >= -62135596800 AND secs < 253402300800 THEN make_timestamp(secs * 1000000) END AS parsed
FROM s
"""

# Statement (DuckDB dialect) of what parse_decimal_comma_values over assignment_feed and fuel_feed returns.
DECIMAL_COMMA_SQL = r"""
WITH t AS (SELECT daily_rate AS x FROM assignment_feed UNION ALL SELECT fuel_liters AS x FROM fuel_feed),
c AS (SELECT DISTINCT trim(x) AS raw_text FROM t
      WHERE x IS NOT NULL AND lower(trim(x)) NOT IN ('', 'null', 'n/a', 'nan', 'none')),
d AS (SELECT raw_text, replace(raw_text, ',', '.') AS y FROM c)
SELECT raw_text,
       CASE WHEN regexp_matches(y, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            THEN CAST(round(TRY_CAST(y AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS value
FROM d
"""
