"""Totals kept by deltas against counting what is left after all changes."""

import os

import pytest

from hazardgeo.llm.token_counts import TokenTotals, encoding

CHANGES = "doc_id long, source string, lang string, text string, deleted boolean, revision long, n_tokens string"
FIRST = [(1, "a", "en", "one two", False, 1, "x"), (2, "a", None, "three", None, 1, "x"), (3, "b", "de", None, False, 1, "x"), (None, None, "en", "no id", False, 1, "x")]
SECOND = [(1, "b", "en", "one two three", False, 2, "x"), (1, "b", "en", "older", False, 1, "x"), (2, "a", None, None, True, 2, "x"), (4, "a", "en", "four", False, 1, "x"), (4, "a", "en", "four", False, 1, "x"), (9, "a", "en", None, True, 1, "x")]


@pytest.fixture()
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_revisions_deletes_and_repeated_commits(spark, work_dir, rank_file):
    size = lambda text: len(encoding(rank_file).encode_ordinary(text))
    store = TokenTotals(spark, f"{work_dir}/totals", rank_file)
    assert store.totals().collect() == []
    store.commit("1", spark.createDataFrame(FIRST, CHANGES))
    want = {("a", "en"): (1, size("one two")), ("a", None): (1, size("three")), ("b", "de"): (1, 0), (None, "en"): (1, size("no id"))}
    assert {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in store.totals().collect()} == want
    for _ in range(2):
        store.commit("2", spark.createDataFrame(SECOND, CHANGES))
        want = {("b", "en"): (1, size("one two three")), ("a", "en"): (1, size("four")), ("b", "de"): (1, 0), (None, "en"): (1, size("no id"))}
        assert {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in store.totals().collect()} == want
    store.commit("1", spark.createDataFrame(FIRST, CHANGES))
    assert {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in store.totals().collect()} == want
