"""Place extraction and geocoding on built rows, and against a brute-force
matcher on generated texts. All names and texts are made up for the tests."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazardgeo.operators.places import (
    extract_locations,
    folded_place_mentions,
    geocode_locations,
    locate,
    resolved_gazetteer,
)
from hazardgeo.schemas import GAZETTEER

GAZ = [
    ("Paris", "GPE", 48.8, 2.3, "Paris, France", 5),
    ("Paris", "GPE", 33.6, -95.5, "Paris, Texas, USA", 3),
    ("Texas", "GPE", 31.0, -100.0, "Texas, USA", 1),
    ("Paris, Texas", "GPE", 33.6, -95.5, "Paris, Texas, USA", 4),
    ("Chile", "GPE", -30.0, -71.0, "Chile", 1),
    ("Chile Herald", "ORG", None, None, None, 1),
    ("NATION_1", "GPE", 1.0, 1.0, "Nation one", 1),
    ("NATION_12", "LOC", 12.0, 12.0, "Nation twelve", 1),
    ("São Tomé", "GPE", 0.3, 6.7, "São Tomé", 1),
    ("Atlantis", "GPE", None, None, None, 9),
    ("Lyon", "GPE", 45.7, 4.8, "B street", 2),
    ("Lyon", "LOC", 45.0, 4.0, "A street", 2),
    ("Baden Baden", "GPE", 48.7, 8.2, "Baden-Baden", 1),
]


def gazetteer(spark):
    return spark.createDataFrame(GAZ, GAZETTEER)


def articles(spark, rows):
    return spark.createDataFrame(rows, "article_id bigint, title string, description string")


def names_by_article(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["article_id"], set()).add(r["name"])
    return out


def test_longest_match_and_labels(spark):
    rows = [
        (1, "Storm nears Paris, Texas", None),
        (2, "Chile Herald reports floods", "Rain in Chile"),
        (3, "NATION_12 and NATION_1", ""),
        (4, "São Tomé quake", "São Tomé quake"),
        (5, "paris is calm", None),
        (6, None, None),
        (7, "", ""),
        (8, "Baden Baden Baden", None),
        (8, "Baden Baden Baden", None),
    ]
    got = names_by_article(extract_locations(articles(spark, rows), gazetteer(spark)))
    assert got == {
        1: {"Paris, Texas"},
        2: {"Chile"},
        3: {"NATION_12", "NATION_1"},
        4: {"São Tomé"},
        8: {"Baden Baden"},
    }


def test_geocode_picks_priority_then_address_and_drops_unresolved(spark):
    rows = [(1, "Paris and Lyon and Atlantis", None)]
    mentions = extract_locations(articles(spark, rows), gazetteer(spark))
    got = {r["name"]: (r["latitude"], r["address"]) for r in
           geocode_locations(mentions, gazetteer(spark)).collect()}
    assert got == {"Paris": (48.8, "Paris, France"), "Lyon": (45.0, "A street")}


def test_resolved_gazetteer_has_one_row_per_name(spark):
    resolved = resolved_gazetteer(gazetteer(spark))
    assert resolved.count() == resolved.select("name").distinct().count()


def test_locate_nests_sorted_by_name(spark):
    rows = [(1, "Texas, Lyon and Chile", None)]
    got = locate(articles(spark, rows), gazetteer(spark)).collect()
    assert [loc["name"] for loc in got[0]["locations"]] == ["Chile", "Lyon", "Texas"]
    assert got[0]["location_count"] == 3


TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def brute_force(text, gaz):
    toks = TOKEN.findall(text or "")
    found = []
    for name, label in {(g[0], g[1]) for g in gaz}:
        name_toks = TOKEN.findall(name)
        n = len(name_toks)
        for s in range(len(toks) - n + 1):
            if n and toks[s:s + n] == name_toks:
                found.append((s, n, name, label))
    kept = [
        o for o in found
        if not any(p[0] <= o[0] and p[0] + p[1] >= o[0] + o[1] and p[1] > o[1] for p in found)
    ]
    return {o[2] for o in kept if o[3] in ("GPE", "LOC")}


WORDS = ["Paris", "Texas", "Chile", "Herald", "NATION_1", "NATION_12", "Baden", "Lyon",
         "storm", "in", ",", "near", "São", "Tomé", "paris"]
texts = st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join)


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, st.one_of(st.none(), texts)), min_size=1, max_size=25))
def test_matches_brute_force(spark, docs):
    rows = [(i, t, d) for i, (t, d) in enumerate(docs)]
    got = names_by_article(extract_locations(articles(spark, rows), gazetteer(spark)))
    want = {}
    for i, t, d in rows:
        names = brute_force(" ".join(x for x in (t, d) if x is not None), GAZ)
        if names:
            want[i] = names
    assert got == want


def test_folded_matching_finds_other_spellings(spark):
    import unicodedata

    rows = [
        (1, unicodedata.normalize("NFD", "Quake in São Tomé"), None),
        (2, "SAO TOME and PARIS, TEXAS", None),
        (3, "Paris and Sao Tome", None),
    ]
    got = {(r["article_id"], r["name"], r["exact"])
           for r in folded_place_mentions(articles(spark, rows), gazetteer(spark)).collect()}
    assert got == {
        (1, "São Tomé", False),
        (2, "São Tomé", False),
        (2, "Paris, Texas", False),
        (3, "Paris", True),
        (3, "São Tomé", False),
    }
