"""The event table stored by month: one event per URL, in few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardgeo.schemas import EVENTS
from hazardgeo.sources.tables import broadcast_if_small


def month_of(published: Column) -> Column:
    """The yyyy-MM that a publication text begins with, null if it doesn't. It follows the
    text, not the instant, as the filters on publication dates do."""
    month = F.substring(published, 1, 7)
    return F.when(month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), month)


def read_event_months(spark: SparkSession, path: str) -> DataFrame:
    """An event table written by ``compact_events``, with its ``month``."""
    schema = T.StructType([*EVENTS.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def compact_events(events: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write a new version of an event table: one event per URL, a folder for each month.

    Of the events with one URL (null equals null) the first stored stays unchanged; the
    others go to the quarantine table. Spark merges small files and splits large ones, so a
    month has about as many files as its size asks for. The old table stays as it is.
    Returns ``doc_id, month`` and the ``removed_ids`` of each event that stays.
    """
    # Only the few URLs that occur again are joined back; counting combines map-side.
    repeated = events.groupBy("url").agg(F.min("doc_id").alias("kept_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    firsts = broadcast_if_small(repeated.select(F.col("url").alias("repeated_url"), "kept_id"))
    removed = events.select("doc_id", "url").join(firsts, F.col("url").eqNullSafe(F.col("repeated_url"))).where("doc_id != kept_id")
    removed = removed.select("doc_id", "kept_id").checkpoint()
    gone = broadcast_if_small(removed)
    columns = [field.name for field in EVENTS.fields]
    kept = events.select(*columns).join(gone, "doc_id", "left_anti").withColumn("month", month_of(F.col("publishedAt")))
    kept.hint("rebalance", "month").write.partitionBy("month").parquet(output_path)
    events.select(*columns).join(gone, "doc_id").write.parquet(quarantine_path)
    lists = removed.groupBy("kept_id").agg(F.sort_array(F.collect_list("doc_id")).alias("removed_ids"))
    written = read_event_months(events.sparkSession, output_path).select("doc_id", "month")
    return written.join(lists, F.col("doc_id") == F.col("kept_id"), "left").select(
        "doc_id", "month", F.coalesce("removed_ids", F.array().cast("array<string>")).alias("removed_ids")
    )


# ---- the same result in SQL (DuckDB) ---------------------------------------------------

COMPACT_EVENT_STORE_SQL = """
SELECT min(doc_id) AS doc_id,
       CASE WHEN regexp_full_match(left(arg_min({'p': publishedAt}, doc_id).p, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN left(arg_min({'p': publishedAt}, doc_id).p, 7) END AS month,
       list_sort(list(doc_id))[2:] AS removed_ids
FROM disaster_events GROUP BY url
"""
