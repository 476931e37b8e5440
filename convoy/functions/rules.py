"""Validation rules and reason columns.

A rule is ``(reason, failed)``: ``failed`` is a boolean Column that is true when
the row breaks the rule.  A NULL ``failed`` passes, so each rule only speaks
about the values it can decide on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]

REASON_SEPARATOR = " | "


def validate_all(rules: Sequence[Rule], sep: str = REASON_SEPARATOR) -> Column:
    """Every failed rule's reason, in rule order, joined by ``sep``; NULL when all pass."""
    joined = F.concat_ws(sep, *[F.when(failed, F.lit(reason)) for reason, failed in rules])
    return F.when(joined != "", joined)


def validate_first(rules: Sequence[Rule]) -> Column:
    """The first failed rule's reason; NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(reason)) for reason, failed in rules])


def add_reason(reason: Column, failed: Column, message: str, replace: bool = False,
               sep: str = REASON_SEPARATOR) -> Column:
    """Extend (or, with ``replace``, overwrite) a reason column when ``failed`` holds."""
    if replace:
        return F.when(failed, F.lit(message)).otherwise(reason)
    appended = F.when(reason.isNull(), F.lit(message)).otherwise(F.concat(reason, F.lit(sep + message)))
    return F.when(failed, appended).otherwise(reason)
