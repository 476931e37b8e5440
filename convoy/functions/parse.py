"""Parsers for the loosely typed texts of the raw feeds.

Every parser returns NULL for text it cannot read instead of raising, and
none depends on the ANSI setting of the session: only ``try_*`` forms are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign: digits with an optional point, or a point and digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Offsets dropped from fuel timestamps without shifting the time: a final Z or +hh:mm / -hh:mm.
FUEL_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_TIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z")
BARE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FULL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_MILLIS_PATTERN = r"^[0-9]{13}\z"
EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"
# Time given to a fuel timestamp that carries only a date.
BARE_DATE_TIME = "07:00:00"
# Epoch seconds of 0001-01-01 00:00:00 and of 10000-01-01 00:00:00 UTC: the representable range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, type_name: str) -> Column:
    """NULL when ``c`` does not convert to ``type_name``."""
    return _col(c).try_cast(type_name)


def parse_number(c: Column | str) -> Column:
    """A plain or exponent number as a double; NULL for any other text, such as '12d', 'NaN' or 'Infinity'."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_decimal(c: Column | str, scale: int = 2) -> Column:
    """A plain decimal text rounded half-up to ``scale`` places, as a double."""
    col = _col(c)
    exact = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("decimal(38,12)"))
    return F.round(exact, scale).cast("double")


def parse_decimal_comma(c: Column | str, scale: int = 2) -> Column:
    """Every comma becomes a point, then a plain decimal rounded to ``scale``: '1,200' is 1.2."""
    return parse_decimal(F.regexp_replace(_col(c), ",", "."), scale)


def parse_number_with_units(c: Column | str) -> Column:
    """Keep only digits and points, then read a number: '14 kmpl' is 14, '-5' is 5, '1.2.3' is NULL."""
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(kept.rlike(DECIMAL_PATTERN), kept.try_cast("double"))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp, NULL outside years 1 to 9999."""
    ok = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_seconds(seconds))


def millis_to_timestamp(millis: Column) -> Column:
    ok = (millis >= F.lit(MIN_EPOCH_SECONDS * 1000)) & (millis < F.lit(MAX_EPOCH_SECONDS * 1000))
    return F.when(ok, F.timestamp_millis(millis))


def parse_epoch_seconds(c: Column | str) -> Column:
    """Drop everything from the first point and read whole epoch seconds (UTC).

    '1704067200.75' is 2024-01-01 00:00:00; epoch milliseconds land after year
    9999 and give NULL, as does any text that is not an integer.
    """
    whole = F.substring_index(_col(c), ".", 1)
    return seconds_to_timestamp(whole.try_cast("bigint"))


def parse_mixed_timestamp(c: Column | str) -> Column:
    """The fuel feed's timestamp forms, read as UTC wall-clock time.

    A final Z or +hh:mm/-hh:mm is dropped without shifting; every T becomes a
    space; a bare date gets 07:00:00; 13 digits are epoch milliseconds and 10
    digits epoch seconds; anything else must be exactly yyyy-MM-dd HH:mm:ss.
    """
    text = F.regexp_replace(F.regexp_replace(_col(c), FUEL_OFFSET_PATTERN, ""), "T", " ")
    digits = text.try_cast("bigint")
    full = F.when(text.rlike(BARE_DATE_PATTERN), F.concat(text, F.lit(" " + BARE_DATE_TIME))).otherwise(text)
    strict = F.when(full.rlike(FULL_TIMESTAMP_PATTERN), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss")))
    return (F.when(text.rlike(EPOCH_MILLIS_PATTERN), millis_to_timestamp(digits))
            .when(text.rlike(EPOCH_SECONDS_PATTERN), seconds_to_timestamp(digits))
            .otherwise(strict))


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 date or date-time (space or T), applying a Z or offset, in UTC; else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(text))


def parse_date_prefix(c: Column | str) -> Column:
    """The first ten characters as yyyy-MM-dd; NULL when they are not such a date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(BARE_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def month_of(c: Column | str) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def day_text(c: Column | str) -> Column:
    """'yyyy-MM-dd' of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def calendar_flags(d: Column | str, holidays: Sequence[str]) -> tuple[Column, Column]:
    """Weekend (Saturday or Sunday) and holiday flags of a date."""
    col = _col(d)
    weekend = F.dayofweek(col).isin(1, 7)
    holiday = col.isin(*[F.lit(h).cast("date") for h in holidays])
    return weekend, holiday


def format_plain_decimal(c: Column | str, scale: int = 2) -> Column:
    """A number rounded to ``scale`` places as plain text with at least one decimal: 4900.0, 4899.25."""
    text = F.round(_col(c).cast("decimal(38,10)"), scale).cast("decimal(38,{})".format(scale)).cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
