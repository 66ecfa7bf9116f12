"""Reading the input tables and handling small dimension tables safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo import schemas

# Declared schemas of the tables read by name from a folder.
TABLE_SCHEMAS = {
    "articles": schemas.CORPUS,
    "search_responses": schemas.RESPONSE,
    "gazetteer": schemas.GAZETTEER,
    "hazard_terms": schemas.HAZARD_TERMS,
    "disaster_events": schemas.EVENTS,
    "signups": schemas.SIGNUPS,
    "alert_prefs": schemas.ALERT_PREFS,
    "entity_annotations": schemas.ENTITY_ANNOTATIONS,
}

# Largest dimension table this library broadcasts or brings to the driver.
MAX_BROADCAST_ROWS = 200_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from a folder of Parquet tables, with its declared schema.

    Every date rule of the jobs is in UTC (publication dates, weekdays,
    look-back windows, bare dates at midnight), so reading pins the session
    time zone to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def bounded_rows(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list | None:
    """All rows of ``df`` when it has at most ``max_rows`` rows, else None.

    Only one row past the bound is ever fetched, so the check itself stays small.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted past no further)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Otherwise it is returned unchanged and the planner keeps a shuffle join.
    """
    if is_small(df, max_rows):
        return F.broadcast(df)
    return df


def keyword_table(hazard_terms: DataFrame) -> DataFrame:
    """Distinct (keyword_rank, disaster_type) rows of the keyword table."""
    return hazard_terms.select(
        F.col("keyword_rank").cast("long").alias("keyword_rank"),
        F.col("disaster_type"),
    ).where(F.col("disaster_type").isNotNull()).dropDuplicates()
