"""Finding the places of stored events anew, after the gazetteer has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgeo.operators.places import located_sql, locate
from hazardgeo.schemas import EVENTS


def refresh_event_locations(events: DataFrame, gazetteer: DataFrame, output_path: str) -> DataFrame:
    """Write a new version of the event table below ``output_path``, with the places that the
    gazetteer now finds in each event's title and description.

    An event in whose text nothing resolves keeps its stored places; all other columns stay
    as they are, and so does the old table. Returns one row per event: its new ``locations``,
    ``refreshed`` (whether the text gave them) and the distinct names added and removed. Run
    again on the new version with the same gazetteer, it changes nothing.
    """
    # Only places are matched and cut off here; the events' texts are read once more, not kept twice.
    found = locate(events, gazetteer, ["doc_id"]).select("doc_id", F.col("locations").alias("found")).checkpoint()

    def renewed(rows: DataFrame) -> DataFrame:
        return rows.join(found, "doc_id", "left").withColumn("stored", F.col("locations")).withColumn("locations", F.coalesce("found", "locations"))

    renewed(events).select(*[f.name for f in EVENTS.fields]).write.parquet(output_path)

    def names(locations: str) -> F.Column:
        listed = F.coalesce(F.col(f"{locations}.name"), F.array().cast("array<string>"))
        return F.filter(listed, lambda name: name.isNotNull())

    return renewed(events.select("doc_id", "locations")).select(
        "doc_id",
        "locations",
        F.col("found").isNotNull().alias("refreshed"),
        F.sort_array(F.array_except(names("locations"), names("stored"))).alias("added_names"),
        F.sort_array(F.array_except(names("stored"), names("locations"))).alias("removed_names"),
    )


# ---- the same result in SQL (DuckDB) ---------------------------------------------------

REFRESH_EVENT_LOCATIONS_SQL = f"""
WITH f AS ({located_sql("SELECT doc_id AS doc, title, description FROM disaster_events")}),
     n AS (SELECT e.doc_id, coalesce(f.locations, e.locations) AS locations, f.doc IS NOT NULL AS refreshed,
                  list_filter(list_distinct(list_transform(e.locations, lambda l: l.name)), lambda x: x IS NOT NULL) AS old,
                  list_filter(list_distinct(list_transform(coalesce(f.locations, e.locations), lambda l: l.name)), lambda x: x IS NOT NULL) AS new
           FROM disaster_events e LEFT JOIN f ON f.doc = e.doc_id)
SELECT doc_id, locations, refreshed, list_sort(list_filter(new, lambda x: NOT list_contains(old, x))) AS added_names,
       list_sort(list_filter(old, lambda x: NOT list_contains(new, x))) AS removed_names
FROM n
"""
