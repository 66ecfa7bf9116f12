"""Periodic runs against looking for every period at every place."""

import hashlib
import random
import re

import pytest

from hazardgeo.llm.periodic_runs import collapse_runs, run_report


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "é\té\x0bé é é é é é", "x " * 5000, " ".join(f"w{i % 700}" for i in range(4000))]
    for _ in range(120):
        words = []
        while len(words) < 60:
            piece = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            words += (piece * rng.randrange(1, 8))[: rng.randrange(1, 50)] + [str(rng.random())] * rng.randrange(2)
        texts.append(" ".join(words))
    return texts


def runs_of(words, periods=4):
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, periods * q):
                found.setdefault((i, j + q), q)
            i = max(j, i) + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


@pytest.mark.parametrize("periods", [3, 4])
def test_runs_equal_brute_force(spark, periods):
    texts = made_up_texts()
    rows = [(i % 100, text, "x") for i, text in enumerate(texts)] + [(None, "b b b b b b", "x")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), periods).collect()
    want = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        runs = runs_of(words, periods)
        want.append((doc_id, runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)


def test_report_names_the_run_with_most_periods(spark):
    text = "x y x y x y x y x y " + "z a a a a a a " + "p q r p q r p q r p q r"
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 11, 6, 1, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,10,2\n11,6,1\n17,12,3\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"x y z a p q r").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, empty, empty)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
