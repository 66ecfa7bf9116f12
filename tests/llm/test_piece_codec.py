"""Chunked encoding against the library's encoding of whole texts, and round trips."""

import os
import random

import pytest

from hazardgeo.llm.piece_codec import Codec, decode, encode


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(11)
    parts = ["the", "    ", " ", "\n", "straße", "数学梦", "aaaa", "====", "\t", "ation", "🙂", "é", "internationalization", "0", ".", "\x00", "ñez", "  the"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    return [None, "", " ", "a", " " * 90, "a" * 200, "数" * 100, "🙂" * 50, *texts]


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 40])
def test_ids_equal_those_of_whole_texts(spark, model_file, chunk):
    rows = [(i, text, "x") for i, text in enumerate(made_up_texts())] + [(9, "the same row twice " * 5, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    ids = encode(docs, model_file, chunk)
    model = Codec(model_file).model
    want = [(i, model.encode(text or ""), text or "") for i, text, _ in rows]
    assert sorted(map(tuple, decode(ids, model_file).collect())) == sorted(want)


def test_no_rows(spark, model_file):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), model_file).collect() == []
