"""Time expressions: ISO-8601 parsing, date parts and look-back bounds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publication texts: a yyyy-MM-dd date, optionally followed by
# THH:mm:ss, an optional fraction and Z or a +HH:mm / -HH:mm offset.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2}))?\z"


def parse_published(s: Column) -> Column:
    """The UTC instant of an ISO-8601 publication text, null when it does not parse.

    A bare date is midnight UTC. The shape is checked first because a plain cast
    also accepts texts such as '2024'; impossible dates still give null.
    """
    return F.when(s.rlike(ISO_PATTERN), F.try_to_timestamp(s)).otherwise(
        F.lit(None).cast("timestamp")
    )


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, yyyy-MM and English weekday name of a UTC instant."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "month_year": F.date_format(ts, "yyyy-MM"),
        "weekday": F.date_format(ts, "EEEE"),
    }


def as_utc(moment: datetime) -> datetime:
    """A naive or aware datetime as an aware UTC datetime (naive means UTC)."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def utc_literal(moment: datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.lit(as_utc(moment))


def iso_bound(moment: datetime, days: int) -> str:
    """ISO text of ``moment`` minus ``days`` days in UTC, without zone.

    Written yyyy-MM-ddTHH:mm:ss, with .ffffff only when microseconds are set,
    so it compares with publication texts in binary order.
    """
    return (as_utc(moment) - timedelta(days=days)).replace(tzinfo=None).isoformat()


def date_text(moment: datetime, days_before: int = 0) -> str:
    """yyyy-MM-dd of the UTC date of ``moment`` minus ``days_before`` days."""
    return (as_utc(moment).date() - timedelta(days=days_before)).isoformat()


def stamp_text(moment: datetime) -> str:
    """Insert-time text yyyy-MM-ddTHH:mm:ss.ffffff of a UTC instant."""
    return as_utc(moment).strftime("%Y-%m-%dT%H:%M:%S.%f")


def published_ts_sql(column: str) -> str:
    """DuckDB SQL for ``parse_published``: the UTC instant of an ISO-8601 text
    (bare date at midnight UTC), NULL when the shape or the date is invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, "
        r"'\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2}))?') "
        f"THEN timezone('UTC', try_cast(CASE WHEN length({column}) = 10 "
        f"THEN {column} || 'T00:00:00Z' ELSE {column} END AS TIMESTAMPTZ)) END"
    )


def utc_sql(column: str) -> str:
    """DuckDB SQL turning a zoned timestamp column into UTC wall-clock time."""
    return f"timezone('UTC', {column})"
