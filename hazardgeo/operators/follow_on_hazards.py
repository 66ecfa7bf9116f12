"""Which hazards follow which: how often, and how soon, one type is reported near another."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgeo.functions.time import parse_published, published_ts_sql

EARTH_RADIUS_KM = 6371.0
# Cells along each side of a block whose points are searched together, and the points of
# one period above which blocks are made smaller.
BLOCK = 32
CROWDED = 200_000


def located_events(events: DataFrame) -> DataFrame:
    """``event, disaster_type, time, spots, n``: events alike in type, instant and coordinates as one row.

    ``time`` is in microseconds. Events without a type, a time that parses or a valid
    coordinate pair are left out.
    """
    valid = F.filter("locations", lambda at: at["latitude"].between(-90, 90) & at["longitude"].between(-180, 180))
    spots = F.array_sort(F.array_distinct(F.transform(valid, lambda at: F.struct(at["latitude"].alias("lat"), at["longitude"].alias("lon")))))
    return (
        events.select("disaster_type", F.unix_micros(parse_published(F.col("publishedAt"))).alias("time"), spots.alias("spots"))
        .where("disaster_type is not null and time is not null and size(spots) > 0")
        .groupBy("disaster_type", "time", "spots").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("event", F.monotonically_increasing_id())
        .checkpoint()
    )


def on_sphere(located: DataFrame, types: list[str], reach_km: float) -> DataFrame:
    """One row per event and spot: its place on the unit sphere, and the cube of side ``reach_km`` around it.

    ``kind`` is the number of its type in ``types``."""
    lat, lon = F.radians("spot.lat"), F.radians("spot.lon")
    kind = (F.array_position(F.lit(types), F.col("disaster_type")) - 1).cast("int").alias("kind")
    points = located.select("event", kind, "time", F.explode("spots").alias("spot")).select(
        "event", "kind", "time",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    return points.select("*", *[F.floor(F.col(axis) * (EARTH_RADIUS_KM / reach_km)).cast("int").alias(f"cell_{axis}") for axis in "xyz"])


def first_waits(cells: np.ndarray, kinds: np.ndarray, times: np.ndarray, spots: np.ndarray,
                asking: np.ndarray, types: int, longest: int, chord: float) -> np.ndarray:
    """For the ``asking`` points and each type: the time until the first near point of another type.

    It is ``longest + 1`` where there is none. Points of one cell and type form a list in order of
    time. Each list around a point is read from the point's time on, until a point is near or
    later than the best so far; lists that lie wholly out of reach are not read.
    """
    low = cells.min(axis=0) - 1
    sides = cells.max(axis=0) - low + 2
    steps = np.array([sides[1] * sides[2], sides[2], 1])
    lists, member = np.unique(((cells - low) @ steps) * types + kinds, return_inverse=True)
    times = times - times.min()
    span = int(times.max()) + 1
    order = np.argsort(member * span + times, kind="stable")
    keys, later, at = (member * span + times)[order], times[order], spots[order]
    starts = np.searchsorted(keys, np.arange(len(lists)) * span)
    ends = np.append(starts[1:], len(keys))
    lowest, highest = np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)
    cell, kind, time, spot = ((cells - low) @ steps)[asking], kinds[asking], times[asking], spots[asking]
    best = np.full((len(cell), types), longest + 1)
    # The own cell comes first: what is found there shortens the search in the others.
    occupied, homes = np.unique(lists // types), np.unique(cell)
    for step in sorted(product((-1, 0, 1), repeat=3), key=lambda step: sum(map(abs, step))):
        away = np.dot(step, steps)
        if not np.isin(homes + away, occupied).any():
            continue
        wanted = (cell + away)[:, None] * types + np.arange(types)
        found = np.minimum(np.searchsorted(lists, wanted), len(lists) - 1)
        who, other = np.nonzero((lists[found] == wanted) & (kind[:, None] != np.arange(types)))
        known = found[who, other]
        gap = np.maximum(np.maximum(lowest[known] - spot[who], spot[who] - highest[known]), 0)
        reached = (gap * gap).sum(axis=1) <= chord * chord
        who, other, known = who[reached], other[reached], known[reached]
        place = np.searchsorted(keys, known * span + time[who], side="right")
        while len(who):
            left = place < ends[known]
            left[left] = later[place[left]] - time[who[left]] < best[who[left], other[left]]
            who, other, known, place = who[left], other[left], known[left], place[left]
            apart = at[place] - spot[who]
            near = (apart * apart).sum(axis=1) <= chord * chord
            best[who[near], other[near]] = later[place[near]] - time[who[near]]
            who, other, known, place = who[~near], other[~near], known[~near], place[~near] + 1
    return best


def block_side(points: DataFrame, period: int, crowded: int) -> int:
    """Cells along each side of a block, so that few blocks hold more than ``crowded`` points of one period."""
    side = BLOCK
    while side > 1:
        blocks = points.groupBy(*[F.floor(F.col(f"cell_{axis}") / side) for axis in "xyz"], F.floor(F.col("time") / period)).count()
        if blocks.where(F.col("count") > crowded).isEmpty():
            break
        side //= 2
    return side


def nearest_in_time(points: DataFrame, types: int, longest: timedelta, reach_km: float, crowded: int = CROWDED) -> DataFrame:
    """``event, other, after, before``: microseconds to the first near event of each other type, and from the last one.

    Points are dealt into blocks of many cells and periods of the longest wait. A block also
    gets the points just outside it and those of the periods beside its own, so each point
    is copied a few times however crowded its place is, and no pairs are made.
    """
    period = longest // timedelta(microseconds=1)
    chord = 2 * math.sin(reach_km / (2 * EARTH_RADIUS_KM))
    side = block_side(points, period, crowded)
    cells, group = ["cell_x", "cell_y", "cell_z"], ["block_x", "block_y", "block_z", "slot"]
    slot = F.floor(F.col("time") / period)
    dealt = points.withColumn("home", F.array(*[F.floor(F.col(c) / side) for c in cells], slot))
    for cell, block in zip(cells, group, strict=False):
        dealt = dealt.withColumn(block, F.explode(F.array_distinct(F.array(*[F.floor((F.col(cell) + step) / side) for step in (-1, 0, 1)]))))
    dealt = dealt.withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
    dealt = dealt.withColumn("asks", F.col("home") == F.array(*group)).drop("home")

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asking = block["asks"].to_numpy()
        if not asking.any():
            return pd.DataFrame({"event": [], "other": [], "after": [], "before": []})
        where, kinds, times = block[cells].to_numpy("int64"), block["kind"].to_numpy("int64"), block["time"].to_numpy("int64")
        spots = block[["x", "y", "z"]].to_numpy()
        # The last event before is the first one after in reversed time.
        after, before = (first_waits(where, kinds, t, spots, asking, types, period, chord) for t in (times, -times))
        who, other = np.nonzero(np.minimum(after, before) <= period)
        return pd.DataFrame({"event": block["event"].to_numpy()[asking][who], "other": other, "after": after[who, other], "before": before[who, other]})

    waits = dealt.groupBy(*group).applyInPandas(search, "event long, other int, after long, before long")
    return waits.groupBy("event", "other").agg(*[
        F.min(F.when(F.col(wait) <= period, F.col(wait))).alias(wait) for wait in ("after", "before")
    ])


def follow_on_hazards(
    events: DataFrame, reach_km: float = 100.0, within: timedelta = timedelta(hours=168), crowded: int = CROWDED
) -> DataFrame:
    """One row per ordered pair of hazard types: how many events of the first have one of the other nearby.

    Two events are near if a place of one lies at most ``reach_km`` from a place of the
    other. The follower of an event is the first near event of the other type after it,
    the forerunner the last one before it, both at most ``within`` away; the same instant
    is neither. Hours are means over the events that have one, null if none has.
    """
    located = located_events(events)
    counts = located.groupBy("disaster_type").agg(F.sum("n").alias("event_count"))
    # The result has a row for each pair of types, so their list is short.
    types = sorted(row["disaster_type"] for row in counts.select("disaster_type").collect()) or [""]
    waits = nearest_in_time(on_sphere(located, types, reach_km), len(types), within, reach_km, crowded)
    found = waits.join(located.select("event", "disaster_type", "n"), "event").withColumn("other_type", F.get(F.lit(types), F.col("other")))
    columns = []
    for wait, count, hours in (("after", "followed_count", "hours_to_follower"), ("before", "preceded_count", "hours_since_forerunner")):
        n = F.sum(F.when(F.col(wait).isNotNull(), F.col("n")))
        waited = F.sum(F.col(wait).cast("decimal(20,0)") * F.col("n")).cast("double")
        columns += [n.alias(count), (waited / n / 3.6e9).alias(hours)]
    pairs = counts.withColumn("other_type", F.explode(F.array_remove(F.lit(types), F.col("disaster_type"))))
    report = pairs.join(found.groupBy("disaster_type", "other_type").agg(*columns), ["disaster_type", "other_type"], "left")
    return report.select(
        F.col("disaster_type").alias("first_type"), "other_type", F.col("event_count").cast("long"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("followed_count", "preceded_count")],
        "hours_to_follower", "hours_since_forerunner",
    )


# ---- the same result in SQL (DuckDB), over the table disaster_events ------------------

FOLLOW_ON_HAZARDS_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, disaster_type AS kind, {published_ts_sql('publishedAt')} AS ts, locations FROM disaster_events),
     p AS (SELECT id, kind, ts, radians(l.latitude) AS lat, radians(l.longitude) AS lon
           FROM (SELECT id, kind, ts, unnest(locations) AS l FROM e WHERE kind IS NOT NULL AND ts IS NOT NULL)
           WHERE l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180),
     near AS (SELECT a.id, a.kind, b.kind AS other, epoch_us(b.ts) - epoch_us(a.ts) AS wait
              FROM p a JOIN p b ON a.kind <> b.kind AND b.ts BETWEEN a.ts - INTERVAL 168 HOUR AND a.ts + INTERVAL 168 HOUR
              WHERE 2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
                    + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 100),
     first AS (SELECT id, kind, other, min(wait) FILTER (WHERE wait > 0) AS after, min(-wait) FILTER (WHERE wait < 0) AS before
               FROM near GROUP BY ALL),
     n AS (SELECT kind, count(DISTINCT id) AS event_count FROM p GROUP BY kind)
SELECT n.kind AS first_type, o.kind AS other_type, n.event_count, count(after) AS followed_count, count(before) AS preceded_count,
       avg(after) / 3.6e9 AS hours_to_follower, avg(before) / 3.6e9 AS hours_since_forerunner
FROM n JOIN n o ON n.kind <> o.kind LEFT JOIN first f ON f.kind = n.kind AND f.other = o.kind
GROUP BY n.kind, o.kind, n.event_count
"""
