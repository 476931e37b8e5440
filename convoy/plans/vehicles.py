"""Vehicle registry: clean vehicle files one at a time, imputing rated KMPL from history.

Each file sees the registry the earlier files left.  A file's KMPL lookup is
the most frequent KMPL per (model, fuel) over the registry plus the file's own
rows; the lookup value replaces the row's own KMPL.  Rows are validated against
every rule at once, one row per upper-cased VIN and file survives, and the
accepted rows replace the registry's rows for their VIN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.config import DEFAULT_CONFIG, FUEL_TYPES, PLACEHOLDER_MODELS, VEHICLE_SENTINELS, FleetConfig
from convoy.functions.parse import parse_number_with_units
from convoy.functions.rules import Rule, validate_all
from convoy.functions.text import canonical_choice, clean_columns
from convoy.operators.lookup import group_mode, impute_from_lookup
from convoy.operators.quality import tag_first, with_row_id
from convoy.schemas import VEHICLE_REGISTRY
from convoy.session import materialize

VEHICLE_COLUMNS = ("vin", "model", "mfg_year", "fuel_type", "base_kmpl")
# A VIN of eight copies of one character.
SAME_CHARACTER_VIN = r"^(.)\1{7}\z"
NUMERIC_MODEL = r"^[0-9]+\z"
NON_ASCII = r"[^\x00-\x7F]"
MAX_MODEL_LENGTH = 50
VIN_LENGTH = 8
DUPLICATE_VIN = "Duplicate VIN in file"


def vehicle_rows(feed: DataFrame) -> DataFrame:
    """Cleaned texts (``c_*``), lookup keys and the row's own KMPL."""
    df = clean_columns(feed, VEHICLE_COLUMNS, VEHICLE_SENTINELS, prefix="c_")
    return df.withColumns({
        "model_key": F.lower("c_model"),
        "fuel_key": F.lower("c_fuel_type"),
        "own_kmpl": parse_number_with_units("c_base_kmpl"),
    })


def kmpl_votes(rows: DataFrame) -> DataFrame:
    return rows.select("model_key", "fuel_key", F.col("own_kmpl").alias("kmpl"))


def registry_votes(registry: DataFrame) -> DataFrame:
    return registry.select(F.lower("model").alias("model_key"), F.lower("fuel_type").alias("fuel_key"),
                           F.col("base_kmpl").alias("kmpl"))


def kmpl_mode(votes: DataFrame) -> DataFrame:
    """Most frequent KMPL per (model_key, fuel_key), ties to the higher value."""
    return group_mode(votes, ["model_key", "fuel_key"], "kmpl").withColumnRenamed("kmpl", "base_kmpl")


def vehicle_rules(config: FleetConfig = DEFAULT_CONFIG) -> list[Rule]:
    vin, model, fuel = F.col("c_vin"), F.col("c_model"), F.col("c_fuel_type")
    kmpl = F.col("imputed_kmpl")
    year = F.col("c_mfg_year").try_cast("int")
    return [
        ("VIN missing", vin.isNull()),
        ("VIN length error", F.length(vin) != VIN_LENGTH),
        ("Model missing", model.isNull()),
        ("KMPL not found in history/file", kmpl.isNull()),
        ("Year range error", year.isNull() | (year < config.vehicle_min_year) | (year > config.vehicle_max_year)),
        ("Invalid KMPL range", (kmpl <= 0) | (kmpl > config.max_kmpl)),
        ("Unsupported Fuel Type", fuel.isNotNull() & canonical_choice(fuel, FUEL_TYPES).isNull()),
        ("Model is numeric", model.rlike(NUMERIC_MODEL)),
        ("Model contains non-ASCII characters", model.rlike(NON_ASCII)),
        ("Model invalid or too long", F.lower(model).isin(*PLACEHOLDER_MODELS) | (F.length(model) > MAX_MODEL_LENGTH)),
        ("VIN all same characters", vin.rlike(SAME_CHARACTER_VIN)),
        ("VIN must contain both letters and numbers", ~(vin.rlike("[A-Z]") & vin.rlike("[0-9]"))),
    ]


def _choice_order() -> list[tuple[str, str, bool]]:
    """Valid rows first, then the cleaned values, then the raw texts (NULLs last)."""
    cleaned = ("c_vin", "c_model", "c_mfg_year", "c_fuel_type", "own_kmpl")
    return [("_invalid", "asc", True)] + [(c, "asc", True) for c in (*cleaned, *VEHICLE_COLUMNS)]


def assess_vehicle_batch(batch: DataFrame, registry: DataFrame, config: FleetConfig) -> DataFrame:
    """Impute, validate and pick one row per upper-cased VIN for one file's rows."""
    lookup = kmpl_mode(kmpl_votes(batch).unionByName(registry_votes(registry)))
    imputed = impute_from_lookup(batch, lookup, ["model_key", "fuel_key"], "base_kmpl", "own_kmpl", "imputed_kmpl")
    checked = imputed.withColumn("corruption_reason", validate_all(vehicle_rules(config))).withColumns(
        {"_invalid": F.col("corruption_reason").isNotNull(), "_vin_key": F.upper("c_vin")})
    chosen = tag_first(checked, ["source_file", "_vin_key"], _choice_order(), "_keep")
    return chosen.withColumn("corruption_reason",
                             F.when(F.col("_keep"), F.col("corruption_reason")).otherwise(F.lit(DUPLICATE_VIN)))


def registry_rows(accepted: DataFrame) -> DataFrame:
    """Stored form of accepted rows: upper VIN, title-case model, listed fuel spelling, KMPL to 2 places."""
    return accepted.select(
        F.upper("c_vin").alias("vin"),
        F.initcap("c_model").alias("model"),
        F.col("c_mfg_year").try_cast("int").alias("mfg_year"),
        canonical_choice(F.col("c_fuel_type"), FUEL_TYPES).alias("fuel_type"),
        F.round("imputed_kmpl", 2).alias("base_kmpl"),
    )


def reject_rows(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("corruption_reason").isNotNull()).select(*VEHICLE_COLUMNS, "source_file",
                                                                      "corruption_reason")


def apply_vehicle_file(registry: DataFrame, batch: DataFrame,
                       config: FleetConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """One file against the registry so far: (new registry, the file's rejects)."""
    assessed = assess_vehicle_batch(batch, registry, config)
    accepted = registry_rows(assessed.filter(F.col("corruption_reason").isNull()))
    kept = registry.join(accepted.select("vin"), "vin", "left_anti")
    return kept.unionByName(accepted), reject_rows(assessed)


def empty_registry(spark) -> DataFrame:
    return spark.createDataFrame([], VEHICLE_REGISTRY)


def source_files(feed: DataFrame) -> list[str]:
    """File names of a feed in arrival order; the list is as long as the number of files."""
    return sorted(r[0] for r in feed.select("source_file").distinct().collect())


def clean_vehicles(feed: DataFrame, config: FleetConfig = DEFAULT_CONFIG,
                   registry: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fold every vehicle file, in name order, into the registry: (registry, rejects)."""
    spark = feed.sparkSession
    rows = with_row_id(vehicle_rows(feed))
    registry = registry if registry is not None else empty_registry(spark)
    rejects = []
    for name in source_files(rows):
        assessed = materialize(assess_vehicle_batch(rows.filter(F.col("source_file") == name), registry, config))
        accepted = registry_rows(assessed.filter(F.col("corruption_reason").isNull()))
        merged = registry.join(accepted.select("vin"), "vin", "left_anti").unionByName(accepted)
        registry = materialize(merged.coalesce(spark.sparkContext.defaultParallelism))
        rejects.append(reject_rows(assessed))
    all_rejects = rejects[0] if rejects else reject_rows(
        rows.withColumn("corruption_reason", F.lit(None).cast("string")).limit(0))
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    return registry, all_rejects


def kmpl_mode_by_model(feed: DataFrame) -> DataFrame:
    """The KMPL lookup over all vehicle rows as one batch, with the vote count of the winner."""
    return kmpl_mode(kmpl_votes(vehicle_rows(feed))).select("model_key", "fuel_key", "base_kmpl", "votes")


def impute_vehicle_kmpl(feed: DataFrame) -> DataFrame:
    """Each vehicle row with its own KMPL and the group's most frequent one (all files as one batch)."""
    rows = vehicle_rows(feed)
    lookup = kmpl_mode(kmpl_votes(rows))
    imputed = impute_from_lookup(rows, lookup, ["model_key", "fuel_key"], "base_kmpl", "own_kmpl", "imputed_kmpl")
    return imputed.select("vin", "source_file", "model_key", "fuel_key", "own_kmpl", "imputed_kmpl")


def parse_kmpl_text(feed: DataFrame) -> DataFrame:
    """Each distinct non-empty KMPL text and the number it holds."""
    rows = vehicle_rows(feed).filter(F.col("c_base_kmpl").isNotNull())
    return rows.select(F.col("c_base_kmpl").alias("raw_text")).distinct().select(
        "raw_text", parse_number_with_units("raw_text").alias("kmpl"))


# Statement (DuckDB dialect) of what parse_kmpl_text over the vehicle_feed table returns.
KMPL_TEXT_SQL = r"""
WITH t AS (SELECT trim(base_kmpl) AS raw_text FROM vehicle_feed)
SELECT DISTINCT raw_text,
       CASE WHEN regexp_matches(regexp_replace(raw_text, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
            THEN CAST(regexp_replace(raw_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS kmpl
FROM t
WHERE raw_text IS NOT NULL AND lower(raw_text) NOT IN ('', 'null', 'n/a', 'nan')
"""

# Statement (DuckDB dialect) of what kmpl_mode_by_model over the vehicle_feed table returns.
KMPL_MODE_SQL = r"""
WITH t AS (
  SELECT CASE WHEN lower(trim(model)) IN ('', 'null', 'n/a', 'nan') THEN NULL ELSE lower(trim(model)) END AS model_key,
         CASE WHEN lower(trim(fuel_type)) IN ('', 'null', 'n/a', 'nan') THEN NULL ELSE lower(trim(fuel_type)) END
           AS fuel_key,
         CASE WHEN lower(trim(base_kmpl)) IN ('', 'null', 'n/a', 'nan') THEN NULL
              ELSE regexp_replace(trim(base_kmpl), '[^0-9.]', '', 'g') END AS k
  FROM vehicle_feed),
v AS (SELECT model_key, fuel_key,
             CASE WHEN regexp_matches(k, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(k AS DOUBLE) END AS kmpl FROM t),
c AS (SELECT model_key, fuel_key, kmpl, count(*) AS votes FROM v
      WHERE model_key IS NOT NULL AND fuel_key IS NOT NULL AND kmpl IS NOT NULL GROUP BY ALL)
SELECT model_key, fuel_key, kmpl AS base_kmpl, votes FROM c
QUALIFY row_number() OVER (PARTITION BY model_key, fuel_key ORDER BY votes DESC, kmpl DESC) = 1
"""
