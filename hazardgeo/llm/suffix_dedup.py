"""Remove long byte strings that a corpus holds more than once.

A radix sort of all suffixes, only as deep as the threshold, by most significant digit
first. Groups that are equal down to the threshold are the repeated strings; a suffix
that is alone in its group needs no further pass. Sorting every suffix of a corpus
would move many times its size, so the digits are chosen to drop most at once:

1. The first digit is the *anchor* of a suffix: of the 64-byte strings in its first
   ``threshold`` bytes, the one with the least hash. Equal strings have equal anchors
   at equal places. Neighbouring suffixes share an anchor and are sorted as one block.
2. The second digit is all text that a block's suffixes cover. Blocks that are equal in
   it hold repeated strings only. Blocks with an anchor that nothing else has are done.
3. Only blocks that share an anchor but differ in text are taken apart, and their
   suffixes compared to the full depth.

Digits are compared by 64-bit hashes. Strings never cross documents, and are judged on
the input, not on what is left. A null or empty text, a text below the threshold and an
empty table come back whole; repeated rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgeo.llm import text_batches
from hazardgeo.llm.text_arrays import BYTE_CODES, RollingHash, covered, mix, sliding_minimum
from hazardgeo.sources.tables import read_table

ANCHOR_BYTES = 64
BLOCK_TEXT, ANCHOR, SUFFIX = 0, 1, 2
PLACE_BITS = np.uint64(32)
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Blocks(NamedTuple):
    """Runs of neighbouring suffixes with one anchor: first and last start, digits."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    text: np.ndarray


def suffix_blocks(rolling: RollingHash, offsets: np.ndarray, threshold: int) -> Blocks:
    anchor_size = min(ANCHOR_BYTES, threshold)
    hashes = rolling.windows(anchor_size)
    count = int(offsets[-1]) - threshold + 1
    if count <= 0:
        return Blocks(*(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64)))
    placed = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_minimum(placed, threshold - anchor_size + 1)
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, offsets[:-1], offsets[1:] - threshold + 1])
    first = np.unique(edges[(edges >= 0) & (edges < count)])
    last = np.append(first[1:], count) - 1
    fits = first + threshold <= offsets[np.searchsorted(offsets, first, "right")]
    first, last = first[fits], last[fits]
    at = place[first]
    shape = ((at - first).astype(np.uint64) << PLACE_BITS) + (last - first).astype(np.uint64)
    # The least hashes are all small: mixed again, they spread over all key ranges.
    return Blocks(first, last, mix(hashes[at]), mix(rolling.runs(first, last + threshold) ^ mix(shape)))


def anchor_notes(blocks: Blocks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors; for each its one block text, or 0 for several; each block's anchor."""
    anchors, which = np.unique(blocks.anchor, return_inverse=True)
    order = np.argsort(which, kind="stable")
    if not len(order):
        return anchors, anchors, which
    starts = np.searchsorted(which[order], np.arange(len(anchors)))
    texts = blocks.text[order]
    least, most = np.minimum.reduceat(texts, starts), np.maximum.reduceat(texts, starts)
    return anchors, np.where(least == most, least, np.uint64(0)), which


def opened_suffixes(blocks: Blocks, answers: list[dict], slots: int) -> np.ndarray:
    """Starts of the suffixes whose block shares its anchor with a different text."""
    anchors, notes, which = anchor_notes(blocks)
    _, differs = text_batches.read_answers(answers, ANCHOR, anchors, slots)
    mixed = (differs | (notes == 0))[which]
    chosen = np.zeros(len(mixed), bool)
    chosen[np.unique(blocks.text, return_index=True)[1]] = True
    first, last = blocks.first[mixed & chosen], blocks.last[mixed & chosen]
    sizes = last - first + 1
    return np.repeat(first - np.append(0, np.cumsum(sizes)[:-1])[: len(first)], sizes) + np.arange(sizes.sum())


def remove_repeated_strings(docs: DataFrame, threshold: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes left."""
    batches = text_batches.write_text_batches(docs, doc_id, text)
    total = batches.agg(F.sum("n_bytes")).first()[0] or 0
    slots = text_batches.slot_count(2 * total // threshold)

    def opened(row: dict) -> tuple[np.ndarray, np.ndarray, RollingHash, Blocks]:
        data, offsets = text_batches.unpack_texts(row["sizes"], row["packed"])
        rolling = RollingHash(BYTE_CODES[data])
        return data, offsets, rolling, suffix_blocks(rolling, offsets, threshold)

    def send_blocks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in record_batches for row in batch.to_pylist()):
            _, _, _, blocks = opened(row)
            anchors, notes, _ = anchor_notes(blocks)
            yield text_batches.key_rows(BLOCK_TEXT, row["batch_id"], np.unique(blocks.text), slots)
            yield text_batches.key_rows(ANCHOR, row["batch_id"], anchors, slots, notes)

    def send_suffixes(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in record_batches for row in batch.to_pylist()):
            _, _, rolling, blocks = opened(row)
            starts = opened_suffixes(blocks, row["answers"], slots)
            keys = np.unique(rolling.runs(starts, starts + threshold))
            yield text_batches.key_rows(SUFFIX, row["batch_id"], keys, slots)

    def remove(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in record_batches for row in batch.to_pylist()):
            data, offsets, rolling, blocks = opened(row)
            texts, which, times = np.unique(blocks.text, return_inverse=True, return_counts=True)
            elsewhere, _ = text_batches.read_answers(row["answers"], BLOCK_TEXT, texts, slots)
            whole = ((times > 1) | elsewhere)[which]
            starts = opened_suffixes(blocks, row["answers"], slots)
            keys, which, times = np.unique(rolling.runs(starts, starts + threshold), return_inverse=True, return_counts=True)
            elsewhere, _ = text_batches.read_answers(row["suffix_answers"], SUFFIX, keys, slots)
            repeated = starts[((times > 1) | elsewhere)[which]]
            gone = covered(
                len(data), np.append(blocks.first[whole], repeated),
                np.append(blocks.last[whole], repeated) + threshold,
            )
            yield text_batches.record_batch(RESULT_SCHEMA, [row["doc_ids"], *cut(data, offsets, gone)])

    answers = text_batches.keys_elsewhere(batches.mapInArrow(send_blocks, text_batches.KEYS_SCHEMA))
    answered = batches.join(answers, "batch_id", "left")
    suffixes = text_batches.keys_elsewhere(answered.mapInArrow(send_suffixes, text_batches.KEYS_SCHEMA))
    suffixes = suffixes.withColumnRenamed("answers", "suffix_answers")
    return answered.join(suffixes, "batch_id", "left").mapInArrow(remove, RESULT_SCHEMA)


def cut(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Per text: bytes, removed bytes, removed runs, and the bytes left."""
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    opens[starts] = gone[starts]
    before, runs = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
    n_removed = before[offsets[1:]] - before[offsets[:-1]]
    kept, ends = data[~gone].tobytes(), offsets - before[offsets]
    texts = [kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.diff(offsets), n_removed, runs[offsets[1:]] - runs[offsets[:-1]], texts


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's documents once repeated 200-byte strings are gone."""
    cleaned = remove_repeated_strings(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
