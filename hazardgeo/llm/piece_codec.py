"""Encode texts to SentencePiece ids and back, long documents in parallel chunks.

A document above ``chunk_chars`` is cut at fixed places, which may fall inside a piece.
What a chunk's pieces are then depends only on where its first piece begins: its state.
Each chunk is encoded for every possible state, which gives a transfer matrix from the
state at its start to the state at its end, with one reachable end for each start (zero;
all others are minus infinity in max-plus terms). The matrices combine along a document,
and the state this yields for each chunk picks the chunk's pieces.

This is exact for byte-pair models. Between two characters that stand side by side in no
piece, a piece must begin (a *closed edge*), and the pieces from a true beginning on are
those of the text from there on. So a chunk is read on to the next closed edge after its
end, and states differ only up to the first closed edge after its start.

The ids equal those of the library for the whole text. Decoding gives back every text,
except that the model itself writes U+2581 as a space. A null or empty text has no ids;
repeated rows are encoded alike; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hazardgeo.llm.text_arrays import slices
from hazardgeo.sources.tables import read_table

CHUNK_CHARS = 30_000
SPACE = "▁"
CHUNK_SCHEMA = "row_key long, doc_id long, chunk long, size long, text string"
PATH_SCHEMA = "row_key long, doc_id long, chunk long, starts array<long>, ends array<long>, heads array<array<int>>, tail array<int>"
IDS_SCHEMA = "doc_id long, ids array<int>"


class Codec:
    """A model with what is needed to encode parts of a text."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)

    @cached_property
    def pieces(self) -> list[str]:
        return [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of text that each id stands for."""
        return np.array([1 if self.model.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)])

    @cached_property
    def open_pairs(self) -> set[str]:
        """Neighbouring characters of any piece."""
        texts = [p.replace(SPACE, " ") for i, p in enumerate(self.pieces) if not self.model.is_byte(i)]
        return {text[i : i + 2] for text in texts for i in range(len(text) - 1)}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    def closed_edge(self, text: str, at: int) -> int:
        """The first place from ``at`` on where a piece must begin."""
        while 0 < at < len(text) and text[at - 1 : at + 1] in self.open_pairs:
            at += 1
        return at

    def encode_inner(self, text: str) -> list[int]:
        """Ids of a text that does not begin a document, so gets no space before it."""
        return self.model.encode("\n" + text)[2:] if text else []

    def paths(self, text: str, first: bool, size: int) -> tuple[list[int], list[int], list[list[int]], list[int]]:
        """States at a chunk's start and end (bytes from either), ids up to the closed edge, ids after it.

        ``text`` begins one character before the chunk unless it is the first, and goes
        on to a closed edge ``size`` characters or more from the chunk's start.
        """
        if first:
            ids = self.model.encode(text)
            # The model puts a space before the text, which takes no byte of it.
            ends, ids = self.cut(ids, len(text[:size].encode()) + 1)
            return [0], [ends], [[]], ids
        edge = self.closed_edge(text, 1)
        end = len(text[1 : size + 1].encode())
        tail, tail_end = [], 0
        if edge <= size:
            tail = self.encode_inner(text[edge:])
            tail_end, tail = self.cut(tail, end - len(text[1:edge].encode()))
        starts, ends, heads = [], [], []
        for at in range(1, min(edge, self.longest + 1) + 1):
            starts.append(len(text[1:at].encode()))
            head = self.encode_inner(text[at:edge])
            head_end = tail_end
            if edge > size:
                head_end, head = self.cut(head, end - starts[-1])
            ends.append(head_end)
            heads.append(head)
        return starts, ends, heads, tail

    def cut(self, ids: list[int], end: int) -> tuple[int, list[int]]:
        """Ids that begin before ``end`` bytes, and how far they reach beyond it."""
        reach = np.append(0, np.cumsum(self.sizes[ids])) if ids else np.zeros(1, np.int64)
        kept = int(np.searchsorted(reach, end))
        return int(reach[min(kept, len(ids))] - end), ids[:kept]


@cache
def codec(model_file: str) -> Codec:
    return Codec(model_file)


def follow(chunks: list[dict]) -> list[int]:
    """All ids of a document: combine its chunks' transfers, then take each one's path."""
    state, ids = 0, []
    for chunk in sorted(chunks, key=lambda chunk: chunk["chunk"]):
        path = chunk["starts"].index(state)
        ids += chunk["heads"][path] + chunk["tail"]
        state = chunk["ends"][path]
    return ids


def encode(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's ``text``."""

    def encode_short(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for first, last in slices(batch.column(1)):
                ids = codec(model_file).model.encode([x or "" for x in batch.column(1)[first:last].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    def split(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in record_batches for row in batch.to_pylist()):
            text, rows = row["text"].replace(SPACE, " "), []
            for chunk, start in enumerate(range(0, len(text), chunk_chars)):
                size = min(chunk_chars, len(text) - start)
                part = text[max(start - 1, 0) : codec(model_file).closed_edge(text, start + size)]
                rows.append((row["row_key"], row["doc_id"], chunk, size, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [*[pa.int64()] * 4, pa.string()], strict=True)],
                names=["row_key", "doc_id", "chunk", "size", "text"],
            )

    def encode_chunks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner = pa.list_(pa.int32())
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in record_batches for i in range(len(batch))):
            paths = codec(model_file).paths(row["text"], row["chunk"] == 0, row["size"])
            kinds = [*[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2, pa.list_(inner), inner]
            values = [row["row_key"], row["doc_id"], row["chunk"], *paths]
            names = ["row_key", "doc_id", "chunk", "starts", "ends", "heads", "tail"]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

    def join_chunks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in record_batches for i in range(len(batch))):
            # Equal rows share a key and are encoded several times; each gets its ids back.
            copies = sum(chunk["chunk"] == 0 for chunk in row["chunks"])
            ids = follow(list({chunk["chunk"]: chunk for chunk in row["chunks"]}.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["doc_id"]] * copies, pa.int64()), pa.array([ids] * copies, pa.list_(pa.int32()))], names=["doc_id", "ids"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    chunks = rows.where(is_long).select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text").mapInArrow(split, CHUNK_SCHEMA)
    paths = chunks.repartition("row_key", "chunk").mapInArrow(encode_chunks, PATH_SCHEMA)
    whole = paths.groupBy("row_key", "doc_id").agg(F.collect_list(F.struct("chunk", "starts", "ends", "heads", "tail")).alias("chunks"))
    return rows.where(~is_long).mapInArrow(encode_short, IDS_SCHEMA).unionByName(whole.mapInArrow(join_chunks, IDS_SCHEMA))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with their ``text``."""

    def decode_batches(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = codec(model_file).model.decode([ids or [] for ids in part.column(1).to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, f"{IDS_SCHEMA}, text string")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Ids of each of the folder's documents, and a digest of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode(encode(read_table(spark, folder, "documents"), model_file), model_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
