"""Approximate figures against exact ones computed from the same tables."""

import math
import os

from pyspark.sql import functions as F
from hazardgeo.operators import insights as I
from hazardgeo.sources.tables import read_table


def within(estimate, exact, share):
    return abs(estimate - exact) <= share * exact


def test_distinct_places_per_type(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "sf0.01"), "disaster_events")
    exact = {
        r["disaster_type"]: (r["places"], r["events"])
        for r in events.select("disaster_type", "doc_id", F.explode_outer("locations.name").alias("n"))
        .groupBy("disaster_type")
        .agg(F.countDistinct("n").alias("places"), F.countDistinct("doc_id").alias("events"))
        .collect()
    }
    got = I.approx_distinct_places(events).collect()
    assert len(got) == len(exact)
    for r in got:
        places, count = exact[r["disaster_type"]]
        assert within(r["distinct_places"], places, 0.05)
        assert r["event_count"] == count
