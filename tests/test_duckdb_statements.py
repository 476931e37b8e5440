"""Queries whose result a SQL statement states, compared with that statement run by DuckDB."""

import os

import duckdb
import pytest

from convoy import queries as Q
from convoy.plans import assignments, vehicles

CASES = [
    ("parse_kmpl_text", vehicles.KMPL_TEXT_SQL),
    ("kmpl_mode_by_model", vehicles.KMPL_MODE_SQL),
    ("parse_epoch_times", assignments.EPOCH_TIMES_SQL),
    ("parse_decimal_comma_values", assignments.DECIMAL_COMMA_SQL),
]


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_duckdb(spark, data_dir, name, sql):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("vehicle_feed", "assignment_feed", "fuel_feed"):
        con.execute("CREATE VIEW {} AS SELECT * FROM read_parquet('{}')".format(table,
                                                                             os.path.join(folder, table + ".parquet")))
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in getattr(Q, name)(spark, folder).collect()]
    assert _norm(got) == _norm(expected)
