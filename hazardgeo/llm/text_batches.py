"""Batches of compressed texts, and a count of which of their keys other batches hold.

Both exact repeat removers need an answer for every window of a corpus: does this
string start anywhere else? One shuffled row per window would take many times the
corpus, so a batch of texts sends its distinct window hashes as sorted arrays, cut by
key range, and gets one bit back for each. A key that a third of the corpus repeats is
sent once by each batch, so no range of keys grows hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgeo.llm.text_arrays import slices, text_bytes
from hazardgeo.session import new_work_path

BATCH_SCHEMA = "batch_id long, doc_ids array<long>, sizes array<long>, packed binary, n_bytes long"
KEYS_SCHEMA = "kind int, slot int, batch_id long, keys binary, notes binary"
ANSWER_SCHEMA = "kind int, slot int, batch_id long, elsewhere binary, differs binary"
KEYS_PER_SLOT = 250_000
LEAST_SLOTS = 64


def write_text_batches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the texts as compressed batches to the shared working folder and read them.

    Later stages join answers to a batch by its id, which only holds once it is written.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "text-batches")
    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    batches = columns.mapInArrow(pack_texts, BATCH_SCHEMA)
    batches.write.option("compression", "uncompressed").parquet(path)
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def pack_texts(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec, made = pa.Codec("zstd", compression_level=3), TaskContext.get().partitionId() << 32
    for batch in record_batches:
        ids, texts = batch.column(0), batch.column(1)
        for first, last in slices(texts):
            data, offsets = text_bytes(texts[first:last])
            row = [made, ids[first:last].to_pylist(), np.diff(offsets).tolist(), codec.compress(data.tobytes(), asbytes=True), len(data)]
            yield record_batch(BATCH_SCHEMA, [[value] for value in row])
            made += 1


def unpack_texts(sizes: list[int], packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch's texts and their n + 1 offsets."""
    offsets = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))]).astype(np.int64)
    data = pa.Codec("zstd").decompress(packed, int(offsets[-1]), asbytes=True) if offsets[-1] else b""
    return np.frombuffer(data, np.uint8), offsets


ARROW_TYPES = {
    "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(),
    "array<long>": pa.list_(pa.int64()),
}


def record_batch(schema: str, columns: list) -> pa.RecordBatch:
    """Columns as a record batch of a flat schema written as Spark writes it."""
    fields = [field.split(" ") for field in schema.split(", ")]
    arrays = [pa.array(values, ARROW_TYPES[kind]) for values, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def slot_count(keys: int) -> int:
    """A power of two: how many key ranges ``keys`` keys are cut into."""
    return 1 << max(LEAST_SLOTS - 1, keys // KEYS_PER_SLOT).bit_length()


def slot_bounds(keys: np.ndarray, slots: int) -> np.ndarray:
    """Where each of ``slots`` equal key ranges begins in sorted keys, and the end."""
    edges = np.arange(slots, dtype=np.uint64) << np.uint64(64 - (slots.bit_length() - 1))
    return np.append(np.searchsorted(keys, edges), len(keys))


def by_column(keys: np.ndarray) -> bytes:
    """Sorted keys, high bytes of all first, so that compression shortens them."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_column(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view(">u8").ravel().astype(np.uint64)


def key_rows(kind: int, batch_id: int, keys: np.ndarray, slots: int, notes: np.ndarray | None = None) -> pa.RecordBatch:
    """A batch's sorted distinct keys, and a note for each if given, cut by key range."""
    bounds = slot_bounds(keys, slots)
    used = np.flatnonzero(np.diff(bounds))
    ranges = [(bounds[slot], bounds[slot + 1]) for slot in used]
    return record_batch(KEYS_SCHEMA, [
        [kind] * len(used), used.tolist(), [batch_id] * len(used),
        [by_column(keys[a:b]) for a, b in ranges],
        [b"" if notes is None else notes[a:b].tobytes() for a, b in ranges],
    ])


def keys_elsewhere(keys: DataFrame) -> DataFrame:
    """Per batch: which keys other batches hold, and which of those with another note."""
    return (
        keys.groupBy("kind", "slot").applyInArrow(answer_slot, ANSWER_SCHEMA)
        .groupBy("batch_id").agg(F.collect_list(F.struct("kind", "slot", "elsewhere", "differs")).alias("answers"))
    )


def answer_slot(table: pa.Table) -> pa.Table:
    sent = [from_column(x) for x in table["keys"].to_pylist()]
    keys = np.concatenate(sent)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    elsewhere = np.empty(len(keys), bool)
    elsewhere[order] = same[1:] | same[:-1]
    differs = np.zeros(len(keys), bool)
    notes = np.frombuffer(b"".join(table["notes"].to_pylist()), np.uint64)
    if len(notes):
        group_starts = np.flatnonzero(~same[:-1])
        ordered = notes[order]
        mixed = np.minimum.reduceat(ordered, group_starts) != np.maximum.reduceat(ordered, group_starts)
        differs[order] = np.repeat(mixed, np.diff(np.append(group_starts, len(keys))))
    ends = np.cumsum([len(x) for x in sent])
    parts = [(end - len(x), end) for x, end in zip(sent, ends, strict=True)]
    return pa.Table.from_batches([record_batch(ANSWER_SCHEMA, [
        table["kind"].to_pylist(), table["slot"].to_pylist(), table["batch_id"].to_pylist(),
        [np.packbits(elsewhere[a:b]).tobytes() for a, b in parts],
        [np.packbits(differs[a:b]).tobytes() if len(notes) else b"" for a, b in parts],
    ])])


def read_answers(answers: list[dict] | None, kind: int, keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers for a batch's sorted distinct keys, in their order."""
    elsewhere, differs = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    bounds = slot_bounds(keys, slots)
    for answer in answers or []:
        if answer["kind"] != kind:
            continue
        a, b = bounds[answer["slot"]], bounds[answer["slot"] + 1]
        for out, name in ((elsewhere, "elsewhere"), (differs, "differs")):
            if answer[name]:
                out[a:b] = np.unpackbits(np.frombuffer(answer[name], np.uint8), count=b - a)
    return elsewhere, differs
