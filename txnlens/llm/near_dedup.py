"""Groups of near-duplicate documents, by min-max hashing.

Under each random permutation of all shingles, two sets share their smallest element with a
probability equal to their Jaccard similarity, and likewise their largest. Keeping both
halves the number of permutations for a signature. Signatures are cut into
bands; sets that agree on a whole band share a bucket and are compared in full.

Buckets can hold a third of all documents, so pairs are never listed. Equal sets count once.
In a few rounds every document is compared with one hub of its buckets, which joins
large groups at a cost in proportion to their size. In buckets that still span several groups, all
members outside the largest group are then compared with all others, in blocks of
bounded size. So every pair that shares a bucket is either in one group or was compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.shingles import mixed, shingles
from txnlens.llm.storage import stored
from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

#: 20 groups of 5 permutations give 40 bands; sets with a similarity of 0.75 miss all of them once in 50,000 pairs.
BAND_GROUPS = 20
BAND_ROWS = 5
#: Rounds in which documents are compared with hubs.
HUB_ROUNDS = 3
#: Members compared with one copy of a hub's text.
SHARE = 1000
#: Shingles in a block of a bucket.
BLOCK = 1_000_000


def multipliers(seed: int = 5) -> np.ndarray:
    """An odd multiplier for each permutation of the 64-bit hashes."""
    return np.random.default_rng(seed).integers(0, 1 << 63, BAND_GROUPS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature: bands of minima, then bands of maxima."""
    low, high = np.full(len(factors), np.iinfo(np.uint64).max), np.zeros(len(factors), np.uint64)
    for begin in range(0, len(found), 512):
        ordered = factors[:, None] * found[None, begin : begin + 512]
        np.minimum(low, ordered.min(axis=1), out=low)
        np.maximum(high, ordered.max(axis=1), out=high)
    keys = np.arange(2 * BAND_GROUPS, dtype=np.uint64)
    rows = np.concatenate((low, high)).reshape(2 * BAND_GROUPS, BAND_ROWS)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def set_hash(found: np.ndarray) -> int:
    """The identity of a shingle set, as a signed 64-bit number."""
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (equal for equal shingle sets, null for empty ones) and ``bands`` of every whole text."""

    def start() -> Callable[[str | None], tuple]:
        factors = multipliers()

        def sign(text: str | None) -> tuple:
            found = shingles(text)
            return (len(found), set_hash(found), band_keys(found, factors)) if len(found) else (0, None, [])

        return sign

    return map_texts(docs, start, {"n_shingles": "long", "node": "long", "bands": "array<long>"})


def linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``hub``, ``node``) whose full shingle sets have a similarity of at least ``percent``.

    ``texts`` may hold further texts under a node's id; only the one that has the node's set counts.
    A hub's text meets its members' in shares of about ``SHARE`` members. Each
    share is read in order, the hub first, so a task holds two sets at a time.
    """
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    hubs = sizes.join(texts.withColumnRenamed("node", "hub"), "hub").select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(None).cast("long").alias("node"), "text")
    members = pairs.join(sizes, "hub").select("hub", F.pmod(F.xxhash64("node"), F.col("shares")).cast("int").alias("share"), "node").join(texts, "node").select("hub", "share", "node", "text")
    ordered = hubs.unionByName(members).repartition("hub", "share").sortWithinPartitions("hub", "share", F.asc_nulls_first("node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for hub, node, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                other = shingles(text.as_py())
                if set_hash(other) != (hub if node is None else node):
                    continue
                if node is None:
                    own = other
                    continue
                shared = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * shared >= percent * (len(own) + len(other) - shared):
                    found.append((hub, node))
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())], names=["hub", "node"])

    return ordered.mapInArrow(compare, "hub long, node long")


def hub_pairs(entries: DataFrame, salt: int, percent: int) -> DataFrame:
    """``hub`` and ``node``: for every document one hub of its ``entries`` in another group and of a similar size.

    Hubs are the first of their bucket in a random order that is the same in all buckets, and documents take
    the first of their hubs, so one text serves as hub for many.
    """
    order = F.xxhash64(F.lit(salt), "node")
    hubs = entries.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "node", "group", "n")).alias("hub"))
    similar_size = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent
    pairs = entries.join(hubs, "bucket").where((F.col("group") != F.col("hub.group")) & similar_size)
    return pairs.groupBy("node").agg(F.min(F.struct("hub.order", "hub.node")).alias("hub")).select(F.col("hub.node").alias("hub"), "node")


def linked_in_buckets(entries: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (``hub``, ``node``) between the groups that meet in a bucket, from full comparison.

    A large bucket is cut into blocks of about ``BLOCK`` shingles, and each task holds two blocks. For
    each document and each other group in the blocks, one link is returned.
    """
    sizes = entries.groupBy("bucket", "group").agg(F.sum("n").alias("n")).groupBy("bucket").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = entries.join(sizes, "bucket").select("bucket", "node", "group", (F.col("group") == F.col("largest")).alias("settled"), block.alias("block"), other)
    cells = dealt.select("bucket", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "node", "group", "settled")
    ordered = cells.join(texts, "node").select("bucket", "a", "b", "node", "group", "settled", "text").repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b")

    def links(members: list[tuple[int, int, bool, np.ndarray]]) -> Iterator[tuple[int, int]]:
        members = list({m[0]: m for m in members}.values())
        nodes, groups = np.array([m[0] for m in members]), np.array([m[1] for m in members])
        sizes = np.array([len(m[3]) for m in members])
        names, places = np.unique(np.concatenate([m[3] for m in members]), return_inverse=True)
        begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        own = np.zeros(len(names), np.int32)
        for i, (node, group, settled, _) in enumerate(members):
            if settled:
                continue
            mine = places[begins[i] : begins[i] + sizes[i]]
            own[mine] = 1
            shared = np.add.reduceat(own[places], begins)
            own[mine] = 0
            found = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (groups != group))
            for k in np.unique(groups[found], return_index=True)[1]:
                yield node, int(nodes[found[k]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members = None, []

        def batch_of(found: Iterator[tuple[int, int]]) -> pa.RecordBatch:
            rows = list(found)
            return pa.RecordBatch.from_arrays([pa.array([h for h, _ in rows], pa.int64()), pa.array([n for _, n in rows], pa.int64())], names=["hub", "node"])

        for batch in batches:
            for *at, node, group, settled, text in zip(*(batch.column(i).to_pylist() for i in range(6)), batch.column(6)):
                if at != cell:
                    if len(members) > 1:
                        yield batch_of(links(members))
                    cell, members = at, []
                found = shingles(text.as_py())
                if set_hash(found) == node:
                    members.append((node, group, settled, found))
        if len(members) > 1:
            yield batch_of(links(members))

    return ordered.mapInArrow(compare, "hub long, node long").distinct()


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``group``) after joining those that ``links`` connect; a group is named by its smallest node."""
    named = lambda end: groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group"))
    edges = links.join(named("hub"), "hub").join(named("node"), "node").where("hub_group <> node_group")
    edges = edges.select(F.greatest("hub_group", "node_group").alias("a"), F.least("hub_group", "node_group").alias("b")).distinct()
    edges = stored(edges, "group-links")
    if edges.isEmpty():
        return groups
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "group-neighbours")
    names = both.select(F.col("a").alias("group")).distinct().withColumn("name", F.col("group"))
    while True:
        # Every group takes the smallest name among its neighbours, then the name that this one has by now.
        near = both.join(names.withColumnRenamed("group", "b"), "b").groupBy("a").agg(F.min("name").alias("near"))
        lower = names.join(near.withColumnRenamed("a", "group"), "group").select("group", "name", F.least("name", "near").alias("new"))
        jumps = lower.select(F.col("group").alias("new"), F.col("new").alias("next"))
        after = stored(lower.join(jumps, "new").select("group", F.col("next").alias("name"), (F.col("next") != F.col("name")).alias("changed")), "group-names")
        names = after.select("group", "name")
        if after.where("changed").isEmpty():
            break
    return groups.join(names, "group", "left").select("node", F.coalesce("name", "group").alias("group"))


def open_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``entries`` of buckets that span several groups, with their ``group``."""
    grouped = entries.join(groups, "node")
    spans = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return grouped.join(spans.select("bucket"), "bucket")


def distinct_buckets(entries: DataFrame) -> DataFrame:
    """``entries`` with one bucket for all that have the same members: similar documents meet in many."""
    members = F.struct(F.count("*").alias("count"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum"), F.bit_xor(F.xxhash64("node")).alias("xor"))
    once = entries.groupBy("bucket").agg(members.alias("members")).groupBy("members").agg(F.min("bucket").alias("bucket"))
    return entries.join(once.select("bucket"), "bucket")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``percent``. Texts without words, null ones included, and rows without an id are linked with nothing.
    Rows that repeat an id are placed by their own texts.
    """
    signed = stored(signatures(docs), "signatures")
    sets = signed.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    sets = stored(sets, "shingle-sets")
    entries = sets.select("node", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    entries = stored(entries.join(shared.select("bucket"), "bucket"), "buckets")
    groups = stored(entries.select("node").distinct().withColumn("group", F.col("node")), "groups")
    texts = stored(docs.select("doc_id", "text").join(sets.select("doc_id", "node").join(groups, "node", "left_semi"), "doc_id").select("node", "text"), "texts-to-compare")

    for salt in range(HUB_ROUNDS):
        opened = stored(open_entries(entries, groups), "open-buckets")
        entries = opened.drop("group")
        if opened.isEmpty():  # all that share a bucket are in one group
            break
        pairs = stored(hub_pairs(opened, salt, percent), "pairs")
        groups = stored(joined_groups(groups, linked(pairs, texts, percent)), "groups")
    unsettled = stored(distinct_buckets(open_entries(entries, groups)), "open-buckets")
    if not unsettled.isEmpty():
        groups = stored(joined_groups(groups, linked_in_buckets(unsettled, texts, percent)), "groups")

    placed = sets.select("node", "doc_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    names = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = placed.select("node", "group").join(names, "group").select("node", "component_id")
    named = signed.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays?"""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
