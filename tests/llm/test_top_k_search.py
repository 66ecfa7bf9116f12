"""Top-k search against scoring every pair."""

import math
import random

from hazardgeo.llm.top_k_search import quantised, top_k


def test_best_matches_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, rng.uniform(-1, 1)]) for _ in range(6)], "x") for i in range(120)]
    rows += [(200, rows[4][1], "x"), (201, None, "x"), (202, [1.0, None], "x"), (203, [math.nan] * 6, "x"), (204, [math.inf] * 6, "x"), (205, [], "x"), (206, [0.5], "x"), (None, [1.0], "x")]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>, chunk string"))
    got = top_k(vectors.where("vec_id % 5 = 0"), vectors, 7).collect()
    exact = {r.vec_id: r.weights for r in vectors.collect()}
    assert set(exact) == set(range(120)) | {200, 205, 206}
    want = []
    for q in (i for i in exact if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], w, strict=False)), i) for i, w in exact.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_fewer_candidates_than_asked_for_and_none(spark):
    two = spark.createDataFrame([(1, [2]), (2, [3])], "vec_id long, weights array<long>")
    assert sorted(map(tuple, top_k(two, two).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert top_k(two.limit(0), two).collect() == [] == top_k(two, two.limit(0)).collect()


def test_a_repeated_query_is_searched_once(spark):
    rows = spark.createDataFrame([(100, [1, 2]), (100, [1, 2]), (1, [3, 0]), (2, [0, 1]), (3, [1, 1])], "vec_id long, weights array<long>")
    got = top_k(rows.where("vec_id = 100"), rows, 2).collect()
    assert sorted(map(tuple, got)) == [(100, 1, 1, 3), (100, 2, 3, 3)]


def test_copied_queries_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1, [2]), (2, [3])], "vec_id long, weights array<long>")
    assert "BroadcastHashJoin" not in top_k(rows, rows)._jdf.queryExecution().toString()
