"""The two exact repeat removers against brute-force versions on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from hazardgeo.llm.suffix_dedup import remove_repeated_strings
from hazardgeo.llm.window_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, source string, batch_id long"


def made_up_texts():
    rng = random.Random(5)
    words = ["é", "sea", "of", "stone", "rain\t", "ox", "A", "a"]
    passage = " ".join(rng.choice(words) for _ in range(30))
    texts = [None, "", " \n", "one", passage, passage, passage + "!", "x" + passage, "ab" * 40, "ß" * 60]
    for _ in range(40):
        filler = [" ".join(rng.choice(words) for _ in range(rng.randrange(25))) for _ in range(2)]
        cut = passage[rng.randrange(20) : len(passage) - rng.randrange(20)]
        texts.append(f"{filler[0]} {cut}\x0b{filler[1]}")
    texts.append(" ".join(str(rng.random()) for _ in range(3000)) + passage)
    return [(i % 45, text, "s", 1) for i, text in enumerate(texts)]


def without_repeated_windows(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0d]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


def without_repeated_strings(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = {j for i in range(len(d) - size + 1) if seen[d[i : i + size]] > 1 for j in range(i, i + size)}
        runs = sum(j - 1 not in gone for j in gone)
        yield len(d), len(gone), runs, bytes(x for j, x in enumerate(d) if j not in gone)


@pytest.mark.parametrize("window", [1, 4, 9])
def test_repeated_word_windows_go_from_every_copy(spark, window):
    rows = made_up_texts()
    got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA).repartition(5), window).collect()
    want = [(i, *r) for (i, *_), r in zip(rows, without_repeated_windows([r[1] for r in rows], window), strict=True)]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("size", [20, 70, 100])
def test_repeated_byte_strings_go_from_every_copy(spark, size):
    rows = made_up_texts()
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), size).collect()
    want = [(i, *r) for (i, *_), r in zip(rows, without_repeated_strings([r[1] for r in rows], size), strict=True)]
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(want)


def test_an_empty_table_stays_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_windows(empty).collect() == []
    assert remove_repeated_strings(empty).collect() == []
