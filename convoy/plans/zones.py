"""Restricted zones: loosely typed JSON records to validated boxes, one per case-insensitive name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.parse import parse_number
from convoy.functions.rules import Rule, validate_all
from convoy.operators.quality import tag_first, with_row_id

ZONE_FIELDS = ("zone_name", "min_lat", "max_lat", "min_long", "max_long")
BOUNDS = ("min_lat", "max_lat", "min_long", "max_long")
# Allowed zone-name characters: ASCII letters, digits, underscore and hyphen.
ZONE_NAME_PATTERN = r"^[a-zA-Z0-9_-]+\z"
MAX_NAME_LENGTH = 100
DUPLICATE_ZONE = "Duplicate Zone Name"


def zone_fields(feed: DataFrame) -> DataFrame:
    """Text of the five zone fields (``t_*``) and the bounds as doubles, one row per record."""
    # Read as text, numbers keep their spelling: 22.0 stays 22.0.
    fields = F.from_json("zone_json", ", ".join(f + " string" for f in ZONE_FIELDS))
    record = F.when(F.try_parse_json("zone_json").isNotNull(), fields)
    texts = {"t_" + f: F.trim(F.col("_record")[f]) for f in ZONE_FIELDS}
    df = feed.withColumn("_record", record).withColumns(texts).drop("_record")
    parsed = {"zone_name": F.col("t_zone_name")}
    parsed.update({b: parse_number("t_" + b) for b in BOUNDS})
    return df.withColumns(parsed)


def parse_zone_records(feed: DataFrame) -> DataFrame:
    return zone_fields(feed).select(*ZONE_FIELDS, "source_file")


def zone_rules() -> list[Rule]:
    name = F.col("zone_name")
    min_lat, max_lat, min_long, max_long = (F.col(b) for b in BOUNDS)
    return [
        ("Invalid/Missing Name", name.isNull() | (name == "") | (F.lower(name) == "null")),
        ("Name too long", F.length(name) > MAX_NAME_LENGTH),
        ("Special characters/Unicode not allowed", ~name.rlike(ZONE_NAME_PATTERN)),
        ("Latitude missing/non-numeric", min_lat.isNull() | max_lat.isNull()),
        ("Longitude missing/non-numeric", min_long.isNull() | max_long.isNull()),
        ("Lat out of bounds", (min_lat < -90) | (max_lat > 90)),
        ("Long out of bounds", (min_long < -180) | (max_long > 180)),
        ("Lat Inverted/Zero-Area", min_lat >= max_lat),
        ("Long Inverted/Zero-Area", min_long >= max_long),
        ("Null Island Suspicion", (min_lat == 0) & (max_lat == 0) & (min_long == 0)),
        ("Global-scale zone suspicious", ((max_lat - min_lat) > 170) & ((max_long - min_long) > 350)),
    ]


def assess_zones(feed: DataFrame) -> DataFrame:
    checked = zone_fields(feed).withColumn("corruption_reason", validate_all(zone_rules())).withColumns(
        {"_invalid": F.col("corruption_reason").isNotNull(), "_name_key": F.upper("zone_name")})
    order = [(c, "asc", True) for c in ("_invalid", *ZONE_FIELDS, "zone_json")]
    chosen = tag_first(with_row_id(checked), ["_name_key"], order, "_keep")
    return chosen.withColumn("corruption_reason",
                             F.when(F.col("_keep"), F.col("corruption_reason")).otherwise(F.lit(DUPLICATE_ZONE)))


def clean_zones(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All zone records at once: (zones, rejects with every reason)."""
    assessed = assess_zones(feed)
    zones = assessed.filter(F.col("corruption_reason").isNull()).select(*ZONE_FIELDS)
    rejects = assessed.filter(F.col("corruption_reason").isNotNull()).select(
        *[F.col("t_" + f).alias(f) for f in ZONE_FIELDS], "corruption_reason")
    return zones, rejects
