"""Loading landed search responses day by day, each day as one version of the event store."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgeo.functions.time import utc_literal
from hazardgeo.plans.ingest import (
    RESPONSE_WINNERS_SQL,
    dedupe_by_url,
    element_number,
    exclude_stored,
    flatten_event,
    response_items,
    with_places,
)
from hazardgeo.sources.events import EventStore, stamp_events, write_quarantine

VERSIONS_SCHEMA = "version long, load_date date, failed_count long, found_count long, added_count long, event_count long"


def load_key(day: date) -> str:
    return f"responses of {day.isoformat()}"


def load_responses_by_day(
    responses: DataFrame, hazard_terms: DataFrame, gazetteer: DataFrame, store: EventStore, as_of: datetime, quarantine_path: str | None = None
) -> DataFrame:
    """Add the located events of every UTC day of ``requested_at`` that isn't loaded yet, one
    commit a day in order of days, and return ``store_versions``.

    All days are worked out in one plan: a URL belongs to the first day that locates it. They
    are written unseen and then published one by one. So a load that broke off can be
    repeated: days already published are left alone, the others start anew.
    """
    spark, day = responses.sparkSession, F.to_date("requested_at")
    done = {commit.key for commit in store.commits()}
    elements = F.when(F.col("status") == "ok", F.coalesce(F.size("articles"), F.lit(0))).otherwise(0)
    counts = responses.groupBy(day.alias("day")).agg(
        F.count_if(F.col("status") != "ok").alias("failed_count"), F.sum(elements).alias("found_count")
    ).collect()
    days = sorted((row for row in counts if load_key(row["day"]) not in done), key=lambda row: row["day"])
    if not days:
        return store_versions(store)
    first_id = store.next_batch_id()
    numbers = spark.createDataFrame([(row["day"], first_id + i) for i, row in enumerate(days)], "day date, batch_id long")
    pending = responses.join(F.broadcast(numbers), day == F.col("day"), "left_semi")
    working = with_places(response_items(pending, hazard_terms), gazetteer, keys=("response_id", "position")).checkpoint()
    # Elements arrive in order of requested_at, so the first of a URL is of its first day.
    winners = dedupe_by_url(flatten_event(working.where("located")))
    new = exclude_stored(winners, store.urls(), working.where("located"))
    dated = new.withColumn("element", element_number()).withColumn("day", day).join(F.broadcast(numbers), "day")
    rows = stamp_events(dated, utc_literal(as_of), id_column="element", origin=1).withColumn("article_id", F.lit(None).cast("long"))
    folder = store.stage(rows)
    if quarantine_path:
        rejected = working.where(~F.col("located")).select(
            F.lit("response").alias("origin"),
            F.concat_ws(":", "response_id", "position").alias("item"),
            F.when(F.col("source").isNull(), "null_source").otherwise("no_location").alias("reason"),
        )
        write_quarantine(rejected, quarantine_path, first_id)
    added = store.staged_counts(folder)
    total = store.read().count()
    for i, row in enumerate(days):
        count = added.get(first_id + i, 0)
        total += count
        info = {"load_date": row["day"].isoformat(), "failed_count": row["failed_count"], "found_count": row["found_count"], "added_count": count, "event_count": total}
        store.publish(folder if count else None, first_id + i, first_id + i, load_key(row["day"]), info)
    return store_versions(store)


def store_versions(store: EventStore) -> DataFrame:
    """The base table as version 0 and every version that a daily load made, with its counts."""
    rows = [(0, None, 0, 0, 0, store.read(version=0).count())]
    for commit in store.commits():
        if "load_date" in commit.info:
            info = commit.info
            rows.append((commit.version, date.fromisoformat(info["load_date"]), *(info[name] for name in ("failed_count", "found_count", "added_count", "event_count"))))
    return store.spark.createDataFrame(rows, VERSIONS_SCHEMA)


# ---- the same result in SQL (DuckDB) ---------------------------------------------------

EVENT_STORE_VERSIONS_SQL = f"""
WITH d AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS load_date, count(*) FILTER (WHERE status <> 'ok') AS failed_count,
                  coalesce(sum(len(articles)) FILTER (WHERE status = 'ok'), 0) AS found_count
           FROM search_responses GROUP BY 1),
     w AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS load_date, count(*) AS n FROM ({RESPONSE_WINNERS_SQL}) w
           WHERE NOT EXISTS (SELECT 1 FROM disaster_events s WHERE s.url IS NOT DISTINCT FROM w.e.url) GROUP BY 1),
     v AS (SELECT row_number() OVER (ORDER BY load_date) AS version, d.*, coalesce(w.n, 0) AS added_count FROM d LEFT JOIN w USING (load_date)),
     b AS (SELECT count(*) AS n FROM disaster_events)
SELECT 0 AS version, NULL AS load_date, 0 AS failed_count, 0 AS found_count, 0 AS added_count, n AS event_count FROM b
UNION ALL
SELECT version, load_date, failed_count, found_count, added_count, b.n + sum(added_count) OVER (ORDER BY version) FROM v, b
"""
