"""Group documents whose sets of five-word shingles are alike.

Min-max hashing: of each permutation of a set's hashes both the least and the greatest
are kept, so ``PERMUTATIONS`` passes give twice as many signature values. Values are
banded, and sets that agree in a band share a bucket. With a Jaccard similarity of 0.85
two sets share none of the 20 buckets once in 2.5 million pairs.

Equal sets are one node. In a bucket, every node is first compared with the few members
that meet most others in their buckets: a round compares with ``HUBS`` of them, and rounds
go on with the next ones while the last round linked any. This joins large groups of copies
without comparing all their pairs. What is then still apart in buckets that weren't compared
in full is matched exactly: two sets can only be alike if they share one of their rarest
shingles. Every link is confirmed on the full sets. Groups are the connected components of
links.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of one to
four words is a set of one sequence. A null, empty or blank text has an empty set and is
linked with nothing. Repeated rows fall in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardgeo.llm.components import connected_components
from hazardgeo.llm.text_arrays import LOWER_CASE, RollingHash, mix, slices, text_bytes, words
from hazardgeo.llm.working_tables import stored
from hazardgeo.sources.tables import read_table

SHINGLE_WORDS = 5
PERMUTATIONS = 40
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
HUBS = 3
# Shingles are counted by their hash's remainder; the counts only decide which come first.
COUNTERS = 1 << 18
MULTIPLIERS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
SIGNATURE_SCHEMA = "row_key long, doc_id long, n_shingles long, node long, bands array<long>"


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    data, offsets = text_bytes(column)
    found = words(LOWER_CASE[data], offsets)
    rolling = RollingHash(found.codes)
    windows, out = rolling.windows(SHINGLE_WORDS), []
    for first, last in zip(found.offsets[:-1], found.offsets[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(windows[first : last - SHINGLE_WORDS + 1]))
        else:
            out.append(rolling.runs(np.array([first]), np.array([last]))[: last - first])
    return out


def signatures(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set sizes, order-free digests and band keys of rows (row_key, doc_id, text)."""
    for batch in record_batches:
        for first, last in slices(batch.column(2)):
            part = batch.slice(first, last - first)
            sets = shingle_sets(part.column(2))
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            keys = np.array(part.column(0)).astype(np.int64)
            nodes, bands = keys.copy(), np.empty((len(filled), BANDS), np.uint64)
            if len(filled):
                hashes = np.concatenate([sets[i] for i in filled])
                starts = np.append(0, np.cumsum(sizes[filled])[:-1])
                nodes[filled] = mix(np.add.reduceat(mix(hashes), starts) + sizes[filled].astype(np.uint64)).view(np.int64)
                values = []
                for multiplier in MULTIPLIERS:
                    permuted = hashes * multiplier
                    values += [np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)]
                for band in range(BANDS):
                    key = np.full(len(filled), band, np.uint64)
                    for value in values[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
                        key = mix(key * np.uint64(31) + value)
                    bands[:, band] = key
            offsets = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(nodes), pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())],
                names=["row_key", "doc_id", "n_shingles", "node", "bands"],
            )


def full_sets(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        for first, last in slices(batch.column(1)):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1)[first:last])]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    mine = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    theirs = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    both = pairs.join(mine, "a").join(theirs, "b").select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    return both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def linked_nodes(rows: DataFrame, signed: DataFrame, percent: int) -> DataFrame | None:
    """``node, root`` of all nodes that are linked with another."""
    spark = rows.sparkSession
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    members = nodes.select("node", "size", "row_key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = stored(members.join(shared, "bucket"), "bucket-members")
    meets = met.groupBy("node").agg(F.sum("members").alias("meets"), F.min("row_key").alias("row_key"))
    chosen = meets.select("node", "row_key")
    sets = stored(rows.select("row_key", "text").join(chosen, "row_key").select("node", "text").mapInArrow(full_sets, "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    central = stored(met.drop("row_key").join(meets.drop("row_key"), "node"), "bucket-members")
    order = Window.partitionBy("bucket").orderBy(F.desc("meets"), "node")
    links, roots, seen = None, None, 0
    while True:
        hubs = central.withColumn("place", F.row_number().over(order)).where(F.col("place") <= seen + HUBS).where(F.col("place") > seen)
        apart = central
        if roots is not None:
            apart = central.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            hubs = hubs.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        hubs = hubs.select("bucket", F.col("node").alias("hub"), F.col("size").alias("hub_size"), *([F.col("root").alias("hub_root")] if roots is not None else []))
        # Sets can't be alike when their sizes are too far apart.
        able = (F.col("node") != F.col("hub")) & (100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
        if roots is not None:
            able &= F.col("root") != F.col("hub_root")
        pairs = apart.join(hubs, "bucket").where(able).select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        found = stored(confirmed(pairs, sets, percent), "links")
        seen += HUBS
        linked = not found.isEmpty()
        if linked:
            links = found if links is None else links.union(found)
            roots = stored(connected_components(links), "roots")
        if not linked or central.where(F.col("members") > seen + 1).isEmpty():
            break
    rest = stored(nodes_apart(central.where(F.col("members") > seen + 1), roots), "nodes-apart")
    if rest.isEmpty():
        return roots
    found = stored(confirmed(pairs_by_rare_shingles(rest.join(sets, "node"), percent), sets, percent), "links")
    if found.isEmpty():
        return roots
    return stored(connected_components(found if links is None else links.union(found)), "roots")


def nodes_apart(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``node, root`` of the members of all buckets that hold more than one group."""
    if roots is None:
        members = members.withColumn("root", F.col("node"))
    else:
        members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("greatest")).where("least < greatest")
    return members.join(split, "bucket", "left_semi").select("node", "root").distinct()


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different roots in (node, root, shingles) that can be alike by their rarest shingles.

    With all sets in one order, rare shingles first, the first shingle that two alike sets
    share has a place near the start of both: enough of either set must follow it.
    """
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("counter")).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column(0).to_numpy()] = counted.column(1).to_numpy()

    def rarest(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            firsts = []
            for shingles in batch.column(2):
                values = shingles.values.to_numpy()
                order = np.lexsort((values, counts[values % COUNTERS]))
                firsts.append(values[order[: len(values) * (100 - percent) // 100 + 1]])
            lengths = np.array([len(x) for x in firsts])
            rows = np.repeat(np.arange(len(firsts)), lengths)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            sizes = np.array([len(x) for x in batch.column(2)])[rows]
            columns = [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(sizes), pa.array(places), pa.array(np.concatenate(firsts))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "root", "size", "place", "shingle"])

    rare = sets.select("node", "root", "shingles").mapInArrow(rarest, "node long, root long, size long, place long, shingle long")
    rare = stored(rare, "rare-shingles")
    longer = rare.select(*[F.col(name).alias(f"longer_{name}") for name in ("shingle", "node", "root", "size", "place")])
    # Of two alike sets the one that isn't longer has their first common shingle nearer to its start.
    shorter = rare.where(F.col("place") * (100 + percent) <= F.col("size") * (100 - percent))
    # What two sets share can't be more than either has from there on. Being a condition of the
    # join, this lets no pair of a group's many members out that can't be alike.
    left = F.least(F.col("size") - F.col("place"), F.col("longer_size") - F.col("longer_place"))
    enough = left * (100 + percent) >= percent * (F.col("size") + F.col("longer_size"))
    able = (F.col("shingle") == F.col("longer_shingle")) & (F.col("root") != F.col("longer_root")) & (F.col("size") <= F.col("longer_size")) & enough
    return shorter.join(longer, able).select(F.least("node", "longer_node").alias("a"), F.greatest("node", "longer_node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per row: ``row_key, doc_id, n_shingles, component_id`` and ``keeper``, the row key of the one to keep."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = docs.select(row_key(docs).alias("row_key"), docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"))
    signed = stored(rows.mapInArrow(signatures, SIGNATURE_SCHEMA), "signatures")
    roots = linked_nodes(rows, signed, percent)
    # The first row is the one with the least id; ids that are null come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    firsts = signed.groupBy("node").agg(first)
    if roots is not None:
        firsts = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        firsts = firsts.drop("first").join(firsts.groupBy("root").agg(F.min("first").alias("first")), "root")
    groups = stored(firsts.select("node", F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("keeper")), "groups")
    return signed.select("row_key", "doc_id", "n_shingles", "node").join(groups, "node").drop("node")


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit("")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows and columns of ``docs`` without all but the first of each group."""
    keepers = near_duplicate_groups(docs, percent).where("row_key = keeper").select(F.col("keeper").alias("kept row")).distinct()
    joined = docs.withColumn("kept row", row_key(docs)).join(keepers, "kept row")
    return joined.dropDuplicates(["kept row"]).drop("kept row")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each of the folder's documents, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
