"""Telemetry: decode broker messages, validate pings, match them to assignments, drop repeats.

Decoding uses Spark's VARIANT type so each field's JSON type is known: a
string field must hold a JSON string, speed a JSON integer and coordinates any
JSON number; anything else is NULL, and a payload that is not one JSON object
decodes to all NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.functions.parse import day_text, month_of, parse_iso_timestamp
from convoy.functions.rules import Rule, validate_first
from convoy.functions.text import normalize_id
from convoy.operators.intervals import point_in_interval
from convoy.operators.quality import pick_first
from convoy.session import materialize

PING_FIELDS = ("vin", "driver_id", "speed", "lat", "long", "event_timestamp")
PING_VIN_PATTERN = r"^[A-Z0-9]{8}\z"
PING_DRIVER_PATTERN = r"^DRV_[0-9]+\z"
NOT_ASSIGNED = "ASSIGNMENT_NOT_FOUND"
# JSON value types (as Spark names them for a VARIANT) that count as integers and as numbers.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


FIELD_KINDS = {"vin": "string", "driver_id": "string", "speed": "int", "lat": "number", "long": "number",
               "event_timestamp": "string"}


def _kind_matches(kind_of: Column, kind: str) -> Column:
    if kind == "string":
        return kind_of == "STRING"
    if kind == "int":
        return kind_of.isin(*INTEGER_TYPES)
    is_number = None
    for prefix in NUMBER_PREFIXES:
        hit = kind_of.startswith(prefix)
        is_number = hit if is_number is None else (is_number | hit)
    return is_number


VALUE_TYPES = {"string": "string", "int": "int", "number": "double"}


def decode_messages(messages: DataFrame, value: str = "value", keep: tuple = ()) -> DataFrame:
    """The six telemetry fields decoded from a UTF-8 JSON payload, next to the ``keep`` columns.

    The payload is parsed once into a VARIANT; each field's JSON type decides
    whether its value is kept.  Only the six fields are inspected, never the
    whole record, so long extra fields cost nothing beyond the parse.
    """
    # The parser ignores what follows a complete value.  So the payload is put into an array with its own hash behind
    # it: the hash stands second only where the payload is one complete value.
    text, hashed = F.col(value).cast("string"), F.xxhash64(value)
    payload = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), hashed.cast("string"), F.lit("]")))
    alone = F.try_variant_get("_payload", "$[1]", "long") == F.col("_hash")
    parsed = messages.select(*keep, payload.alias("_payload"), hashed.alias("_hash")).select(
        *keep, F.when(alone, F.try_variant_get("_payload", "$[0]", "variant")).alias("_record"))
    # A field path on an array or a scalar gives NULL, so only objects yield values.
    fields = parsed.select(*keep, *[F.try_variant_get("_record", "$." + n, "variant").alias("_f_" + n)
                                    for n in PING_FIELDS])
    typed = fields.select(*keep,
                          *[F.schema_of_variant("_f_" + n).alias("_k_" + n) for n in PING_FIELDS],
                          *[F.try_variant_get("_f_" + n, "$", VALUE_TYPES[FIELD_KINDS[n]]).alias("_v_" + n)
                            for n in PING_FIELDS])
    return typed.select(*keep, *[F.when(_kind_matches(F.col("_k_" + n), FIELD_KINDS[n]), F.col("_v_" + n)).alias(n)
                                 for n in PING_FIELDS])


def decode_ping_messages(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, keep=("topic_partition", "msg_offset", "msg_time"))


def telemetry_rules() -> list[Rule]:
    vin, driver, ts = F.col("vin_n"), F.col("driver_n"), F.col("ts")
    speed, lat, lon = F.col("speed"), F.col("lat"), F.col("long")
    return [
        ("VIN_NULL", vin.isNull()),
        ("VIN_INVALID", ~vin.rlike(PING_VIN_PATTERN)),
        ("DRIVER_NULL", driver.isNull()),
        ("DRIVER_INVALID", ~driver.rlike(PING_DRIVER_PATTERN)),
        ("TIMESTAMP_INVALID", ts.isNull()),
        ("SPEED_INVALID", (speed < 0) | (speed > 200)),
        ("LAT_INVALID", (lat < -90) | (lat > 90)),
        ("LONG_INVALID", (lon < -180) | (lon > 180)),
    ]


def validated_pings(decoded: DataFrame) -> DataFrame:
    """Decoded messages with normalised ids, the parsed time and the first failing rule."""
    rows = decoded.withColumns({
        "vin_n": normalize_id("vin"),
        "driver_n": F.upper("driver_id"),
        "ts": parse_iso_timestamp("event_timestamp"),
    })
    return rows.withColumn("corruption_reason", validate_first(telemetry_rules()))


def match_pings(valid: DataFrame, history: DataFrame, how: str = "left_semi") -> DataFrame:
    intervals = history.select(F.col("vin").alias("vin_n"), F.col("driver_id").alias("driver_n"), "start_date",
                               "end_date", "daily_rate")
    return point_in_interval(valid, intervals, ["vin_n", "driver_n"], "ts", how=how)


def silver_rows(matched: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One ping per (vin, event time): smallest (driver, speed, lat, long), NULLs last."""
    slim = matched.select("vin_n", "ts", "driver_n", "speed", "lat", "long")
    order = [(c, "asc", True) for c in ("driver_n", "speed", "lat", "long")]
    return telemetry_table(pick_first(slim, ["vin_n", "ts"], order), config)


def speed_flag(speed: Column, limit: int = DEFAULT_CONFIG.speed_limit) -> Column:
    """HIGH above the limit, else NORMAL (a NULL speed is NORMAL)."""
    return F.when(speed > limit, F.lit("HIGH")).otherwise(F.lit("NORMAL"))


def telemetry_table(rows: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    return rows.select(
        F.col("vin_n").alias("vin"), F.col("driver_n").alias("driver_id"), "speed", "lat", "long",
        F.col("ts").alias("event_timestamp"), speed_flag(F.col("speed"), config.speed_limit).alias("speed_flag"),
        day_text("ts").alias("event_date"), month_of("ts").alias("month"))


def reject_rows(rows: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    return rows.select(F.col("vin_n").alias("vin"), "driver_id", "speed", "lat", "long", "event_timestamp",
                       "corruption_reason",
                       F.lit(config.as_of_date.isoformat()).alias("corrupt_date"))


def assign_or_reject(checked: DataFrame, history: DataFrame) -> DataFrame:
    """Validated pings, those without a booking at their time now rejected as unassigned; one join for all.

    A ping at the instant where two bookings of its driver meet has a row for
    each, so accepted rows still have to be chosen by (vehicle, time).
    """
    intervals = history.select(F.col("vin").alias("_vin"), F.col("driver_id").alias("_driver"), "start_date", "end_date")
    held = (F.col("corruption_reason").isNull() & (F.col("vin_n") == F.col("_vin")) & (F.col("driver_n") == F.col("_driver"))
            & (F.col("start_date") <= F.col("ts")) & (F.col("end_date").isNull() | (F.col("ts") <= F.col("end_date"))))
    reason = F.coalesce("corruption_reason", F.when(F.col("_vin").isNull(), F.lit(NOT_ASSIGNED)))
    return checked.join(intervals, held, "left").withColumn("corruption_reason", reason).select(*checked.columns)


def clean_telemetry(decoded: DataFrame, history: DataFrame,
                    config: FleetConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(silver telemetry, rejects with the first failing reason)."""
    checked = validated_pings(decoded).select("vin_n", "driver_n", "ts", *[c for c in PING_FIELDS if c != "vin"], "corruption_reason")
    marked = materialize(assign_or_reject(checked, history))
    return (silver_rows(marked.filter(F.col("corruption_reason").isNull()), config),
            reject_rows(marked.filter(F.col("corruption_reason").isNotNull()), config))


def ping_assignment_match(decoded: DataFrame, history: DataFrame) -> DataFrame:
    valid = validated_pings(decoded).filter(F.col("corruption_reason").isNull())
    pairs = match_pings(valid, history, "inner")
    return pairs.select("p.topic_partition", "p.msg_offset", F.col("p.vin_n").alias("vin"),
                        F.col("p.driver_n").alias("driver_id"), F.col("p.ts").alias("event_timestamp"),
                        F.col("i.start_date"), F.col("i.daily_rate"))
