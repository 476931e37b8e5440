"""Text normalisation of raw feed columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.config import SENTINELS


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def clean_text(c: Column | str, sentinels: Sequence[str] = SENTINELS) -> Column:
    """Trim spaces and turn sentinel texts (any case) into NULL.

    Spark's ``trim`` removes spaces only, so tabs and other whitespace survive
    and keep failing format checks, as they should.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.trim(col)
    if not sentinels:
        return t
    return F.when(~F.lower(t).isin(*sentinels), t)


def clean_columns(df: DataFrame, cols: Iterable[str], sentinels: Sequence[str] = SENTINELS,
                  prefix: str = "") -> DataFrame:
    """Add ``prefix + name`` holding the cleaned text of each column, in one projection."""
    cols = list(cols)
    return df.select("*", *[clean_text(c, sentinels).alias(prefix + c) for c in cols])


def normalize_id(c: Column | str) -> Column:
    """Trim and upper-case an identifier (VIN, driver id, zone key)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def canonical_choice(c: Column, choices: Sequence[str]) -> Column:
    """The listed spelling of ``c`` when it equals one of ``choices`` ignoring case, else NULL."""
    expr = None
    for choice in choices:
        hit = F.lower(c) == choice.lower()
        expr = F.when(hit, F.lit(choice)) if expr is None else expr.when(hit, F.lit(choice))
    return expr
