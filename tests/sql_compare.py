"""Compare a Spark result with SQL of the same result run by DuckDB over the same tables.

Rows are compared as multisets. Nested rows and arrays become tuples; doubles
match within a relative 1e-9, since summation order differs between engines.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "articles",
    "search_responses",
    "gazetteer",
    "hazard_terms",
    "disaster_events",
    "signups",
    "alert_prefs",
    "entity_annotations",
]


class Approx(float):
    """A double that equals any double within a relative 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return Approx(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def difference(spark_rows, sql_rows) -> tuple[list, list]:
    """(rows only Spark has, rows only the SQL has), up to five each.

    Rows are matched as multisets; doubles match within a relative 1e-9.
    """
    left = [normalize(tuple(r)) for r in spark_rows]
    right = Counter(normalize(tuple(r)) for r in sql_rows)
    only_left = []
    for row in left:
        if right[row] > 0:
            right[row] -= 1
            if right[row] == 0:
                del right[row]
        else:
            only_left.append(row)
    return only_left[:5], list(right.elements())[:5]
