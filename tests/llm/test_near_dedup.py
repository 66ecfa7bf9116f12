"""Near-duplicate groups against comparing every pair of full shingle sets."""

import random

from hazardgeo.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_rows():
    """One long group of copies with more and more words changed, and odd texts."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(4000)}" for _ in range(300)]
    texts = [None, "", " ", "Two words", "two WORDS", "one two three four", "one two three four five", " ".join(base), " ".join(base).upper()]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"w{rng.randrange(4000)}" for _ in range(50)) for _ in range(20)]
    return [(i, text, "x") for i, text in enumerate(texts)] + [(3, "Two words", "x"), (None, "two words", "x"), (None, None, "x")]


def brute_force(rows):
    sets = [shingles(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, mine in enumerate(sets):
        for j, theirs in enumerate(sets[:i]):
            if mine and theirs and 100 * len(mine & theirs) >= 85 * len(mine | theirs) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)], least


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    want, least = brute_force(rows)
    got = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(least)


def test_pairs_within_a_family_of_less_alike_texts(spark):
    """Texts with one long passage in common are alike to 0.82; only some have a partner at 0.87."""
    passage, texts = [f"w{i}" for i in range(270)], []
    for i in range(240):
        own = [f"x{i}-{j}" for j in range(30)]
        texts.append(" ".join(passage + own))
        if i % 40 == 0:
            texts.append(" ".join(passage + own[:10] + [f"y{i}-{j}" for j in range(20)]))
    rows = [(i, each) for i, each in enumerate(texts)]
    want, least = brute_force([(*row, "x") for row in rows])
    assert len(least) == len(rows) - 6
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
