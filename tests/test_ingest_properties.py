"""The backfill against a brute-force Python version of its rules, on
generated corpora with copies, null URLs, missing sources, junk dates and other
languages. Articles, hosts and places are made up for the tests."""

import datetime as dt
import tempfile

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazardgeo.functions.time import as_utc
from hazardgeo.plans import ingest as G
from hazardgeo.schemas import CORPUS, EVENTS, GAZETTEER, HAZARD_TERMS
from hazardgeo.sources.events import EventStore

TOKEN = regex.compile(r"[\p{L}\p{N}_]+")
KEYWORDS = [(0, "earthquake"), (1, "flood")]
PLACES = {"Lyon": (45.7, 4.8), "Nice": (43.7, 7.2)}
STORED = "https://s.example/stored"
WORDS = ["Flood", "earthquake", "EARTHQUAKE", "floods", "in", "Lyon", "Nice", "lyon", "quiet"]
DATES = ["2024-03-07T10:00:00Z", "2024-03-07T10:00:00+02:00", "2024-03-06", "junk", None, "2024-03-07T09:00:00.5Z"]
URLS = ["https://a.example/1", "https://a.example/2", STORED, None]

text = st.lists(st.sampled_from(WORDS), max_size=5).map(" ".join)
article = st.tuples(
    st.integers(1, 12),
    st.sampled_from([("w", "Wire"), None]),
    text,
    st.one_of(st.none(), text),
    st.sampled_from(URLS),
    st.sampled_from(DATES),
    st.sampled_from(["en", "en", "fr"]),
)


def parse(s):
    if s is None or not regex.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2}))?", s):
        return None
    return as_utc(dt.datetime.fromisoformat(s.replace("Z", "+00:00")))


def brute_force(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], r)
    candidates = []
    for aid, source, title, desc, url, pub, lang in by_id.values():
        if lang != "en":
            continue
        toks = {t.lower() for t in TOKEN.findall(" ".join(x for x in (title, desc) if x))}
        places = set(TOKEN.findall(" ".join(x for x in (title, desc) if x))) & set(PLACES)
        ts = parse(pub)
        for rank, kw in KEYWORDS:
            if kw in toks and source is not None and places:
                key = (rank, -ts.timestamp() if ts else float("inf"), aid)
                candidates.append((key, url, aid, kw))
    best = {}
    for key, url, aid, kw in sorted(candidates):
        best.setdefault(url, (url, aid, kw))
    return {v for u, v in best.items() if u != STORED}


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(article, min_size=1, max_size=20))
def test_backfill_matches_brute_force(spark, rows):
    # Copies of one article_id must be exact, so the first row of an id wins.
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    rows = [first[r[0]] for r in rows]
    landed = dt.datetime(2024, 3, 7, 12)
    corpus = spark.createDataFrame(
        [(a, s, None, t, d, u, None, p, None, lang, landed) for a, s, t, d, u, p, lang in rows], CORPUS)
    terms = spark.createDataFrame(KEYWORDS, HAZARD_TERMS)
    gaz = spark.createDataFrame([(n, "GPE", la, lo, n, 1) for n, (la, lo) in PLACES.items()], GAZETTEER)
    work = tempfile.mkdtemp(prefix="hazardgeo-prop-")
    spark.createDataFrame([("s0", "t", None, None, STORED, None, "2024-01-01", "Wire", "flood",
                            [("Lyon", 1.0, 1.0, "Lyon")], "x")], EVENTS).write.parquet(f"{work}/base")
    store = EventStore(spark, f"{work}/store", base=f"{work}/base")
    result = G.backfill_corpus(corpus, terms, gaz, store, dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc))
    got = {(r["url"], r["article_id"], r["disaster_type"]) for r in result.events.collect()}
    assert got == brute_force(rows)
