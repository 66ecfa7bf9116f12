"""Follow-on hazards and weekly forecasts."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from hazardgeo.operators.event_forecast import forecast_hazard_events
from hazardgeo.operators.follow_on_hazards import follow_on_hazards
from hazardgeo.schemas import EVENTS

START = datetime(2024, 1, 1)


def event(number, kind, when, spots):
    locations = [(f"Town {lat}, {country}", lat, lon, None) for lat, lon, country in spots]
    text = f"{when.isoformat()}Z" if when else "soon"
    return (str(number), None, None, None, None, None, text, None, kind, locations, None)


def kilometres(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2))


def test_followers_equal_comparing_every_pair(spark):
    rng = random.Random(3)
    # Around the date line and a pole, where longitudes wrap, in whole hours so that instants tie.
    centres = [(0.0, 179.9), (89.6, 20.0), (45.0, 5.0)]
    made = []
    for _ in range(260):
        spots = []
        for _ in range(rng.choice([1, 1, 2])):
            lat, lon = rng.choice(centres)
            lon = lon + rng.uniform(-1, 1) if lat < 80 else rng.uniform(-180, 180)
            spots.append((min(lat + rng.uniform(-0.7, 0.7), 90.0), (lon + 180) % 360 - 180))
        made.append((rng.choice(["flood", "storm", "fire"]), rng.randrange(900), spots))
    made += made[:5]
    rows = [event(i, kind, START + timedelta(hours=hour), [(*s, "X") for s in spots]) for i, (kind, hour, spots) in enumerate(made)]
    rows += [event("a", "quake", None, [(1.0, 1.0, "X")]), event("b", "quake", START, [(91.0, 1.0, "X"), (None, 1.0, "X")]), event("c", None, START, [(1.0, 1.0, "X")])]
    want = {}
    for kind in ("flood", "storm", "fire"):
        for other in {"flood", "storm", "fire"} - {kind}:
            after, before = [], []
            for k, hour, spots in made:
                waits = [h - hour for o, h, there in made if k == kind and o == other and abs(h - hour) <= 168
                         and any(kilometres(a, b) <= 100 for a in spots for b in there)]
                after += [min(w for w in waits if w > 0)] if any(w > 0 for w in waits) else []
                before += [min(-w for w in waits if w < 0)] if any(w < 0 for w in waits) else []
            want[kind, other] = (sum(k == kind for k, _, _ in made), len(after), len(before), round(sum(after) / len(after), 6), round(sum(before) / len(before), 6))
    for crowded in (2000, 3):
        got = follow_on_hazards(spark.createDataFrame(rows, EVENTS), crowded=crowded).collect()
        assert {(r[0], r[1]): (*r[2:5], round(r[5], 6), round(r[6], 6)) for r in got} == want
    assert follow_on_hazards(spark.createDataFrame([], EVENTS)).count() == 0


def made_events(level, seed):
    """About 1,500 events over 26 weeks; ``level`` gives a pair's weekly mean."""
    rng, rows = random.Random(seed), []
    for week in range(26):
        for c in range(12):
            for k in range(5):
                count = sum(rng.random() < level(c, k, week) / 40 for _ in range(40))
                for _ in range(count):
                    when = START + timedelta(weeks=week, seconds=rng.randrange(7 * 86400))
                    rows.append(event(len(rows), f"kind {k}", when, [(1.0, 1.0, f"C{c}")]))
    return rows


def surprise(expected, actual):
    return expected - actual + (actual * math.log(actual / expected) if actual else 0)


def check_forecasts(spark, rows):
    counts = defaultdict(int)
    for row in rows:
        week = (datetime.fromisoformat(row[6][:-1]) - START).days // 7
        counts[row[9][0][0].split(", ")[1], row[8], week] += 1
    got = forecast_hazard_events(spark.createDataFrame(rows, EVENTS), START, START + timedelta(weeks=26)).collect()
    missed = [0.0] * 4
    for r in got:
        week = (r.week_start - START.date()).days // 7
        assert r.expected_count > 0 and 18 <= week <= 26
        assert r.actual_count == (None if week == 26 else counts[r.country, r.disaster_type, week])
        if week == 26:
            continue
        past = {key: n for key, n in counts.items() if key[2] < week}
        own = {w: past.get((r.country, r.disaster_type, w), 0) for w in range(week)}
        in_country = sum(n for (c, _, _), n in past.items() if c == r.country)
        share = sum(n for (_, k, _), n in past.items() if k == r.disaster_type) / sum(past.values())
        simple = [sum(own.values()) / week, sum(own[w] for w in range(week - 4, week)) / 4, in_country / week * share]
        for i, expected in enumerate([r.expected_count, *[max(e, 0.001) for e in simple]]):
            missed[i] += surprise(expected, r.actual_count)
    assert len(got) == 9 * len({k[0] for k in counts}) * len({k[1] for k in counts})
    assert missed[0] <= 1.05 * min(missed[1:]), missed


def test_forecasts_keep_up_with_the_best_simple_one(spark):
    check_forecasts(spark, made_events(lambda c, k, week: (c + 1) * (k + 1) / 40, 1))
    check_forecasts(spark, made_events(lambda c, k, week: 4.0 if (c * 5 + k + week // 9) % 7 == 0 else 0.1, 2))


def test_forecasts_learn_from_earlier_weeks_only(spark):
    rows = made_events(lambda c, k, week: (c + 1) / 20, 3)
    until = START + timedelta(weeks=22)
    early = [r for r in rows if datetime.fromisoformat(r[6][:-1]) < until]
    whole = forecast_hazard_events(spark.createDataFrame(rows, EVENTS), START, START + timedelta(weeks=26))
    cut = forecast_hazard_events(spark.createDataFrame(early, EVENTS), START, until)
    key = lambda r: (r.week_start, r.country, r.disaster_type)
    known = {key(r): r.expected_count for r in whole.collect()}
    shared = [r for r in cut.collect() if key(r) in known]
    assert len(shared) > 100
    assert all(abs(r.expected_count - known[key(r)]) < 1e-9 for r in shared)
    assert forecast_hazard_events(spark.createDataFrame([], EVENTS), START, until).count() == 0
