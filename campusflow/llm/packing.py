"""Pack documents into training sequences of equal room by conflict-constrained best fit.

Bins are kept by the room left in them. A document goes to the bin whose room
is tightest; if that bin already holds its duplicate cluster, or as many
documents of its source as allowed, the search goes on to the next larger room
until a bin fits, and a new bin is opened only if none does. What a bin holds
is carried as two bitmaps, so a conflict is one bit operation.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.mixing import word_count
from campusflow.llm.near_duplicates import near_duplicate_groups
from campusflow.session import stored

#: Words in a sequence.
ROOM = 2048
#: Documents of one source that a sequence may hold.
PER_SOURCE = 4
#: Documents, and characters, that one task packs together, about.
SHARD_ROWS = 4096
SHARD_CHARS = 1 << 26
SEED = 30_011


class Piece(NamedTuple):
    """Where a run of a document's words lies: ``start`` counts words from 0."""

    item: int
    start: int
    words: int
    bin: int


def best_fit(sizes: Sequence[int], sources: Sequence[Hashable], clusters: Sequence[Hashable],
             room: int = ROOM, per_source: int = PER_SOURCE) -> list[Piece]:
    """Pack items into bins; documents longer than a bin fill whole bins first.

    Larger remainders are packed first, equal ones in the given order. Items
    without words need no bin and get no piece.
    """
    pieces, bins = [], 0
    rest = []
    for item, size in enumerate(sizes):
        full, remainder = divmod(size, room)
        pieces += [Piece(item, k * room, room, bins + k) for k in range(full)]
        bins += full
        if remainder:
            rest.append((-remainder, item))
    repeated = {}
    for cluster in clusters:
        repeated[cluster] = repeated.get(cluster, 0) + 1
    cluster_bit = {c: 1 << i for i, c in enumerate(c for c, n in repeated.items() if n > 1)}
    source_base = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}

    by_room: list[list[list[int]]] = [[] for _ in range(room + 1)]  # of [bin, source slots, cluster bits]
    rooms = 0  # bit r is set if a bin has r words left
    for size, item in sorted(rest):
        size = -size
        base = source_base[sources[item]]
        slots = ((1 << per_source) - 1) << base
        cluster = cluster_bit.get(clusters[item], 0)
        ahead, left, chosen = rooms >> size, size, None
        while ahead and chosen is None:
            step = (ahead & -ahead).bit_length() - 1
            left += step
            ahead >>= step
            chosen = next((i for i, (_, held, copies) in enumerate(by_room[left])
                           if held & slots != slots and not copies & cluster), None)
            if chosen is None:
                ahead, left = ahead >> 1, left + 1
        if chosen is None:
            target, left = [bins, 0, 0], room
            bins += 1
        else:
            target = by_room[left].pop(chosen)
            if not by_room[left]:
                rooms &= ~(1 << left)
        pieces.append(Piece(item, -(-sizes[item] // room) * room - room, size, target[0]))
        taken = target[1] & slots
        target[1] |= (taken << 1 | 1 << base) & slots
        target[2] |= cluster
        if left > size:
            by_room[left - size].append(target)
            rooms |= 1 << (left - size)
    return pieces


def _shard(df: DataFrame, chars: str) -> DataFrame:
    """Deal the rows to shards at random, so that no key, source or cluster fills one.

    The rows come from written files, in which a repeated task finds the same
    rows in the same order and so draws the same numbers.
    """
    rows, total = df.agg(F.count("*"), F.sum(chars)).first()
    shards = int(max(1, rows / SHARD_ROWS, (total or 0) / SHARD_CHARS) + 0.999)
    return df.withColumn("_shard", F.floor(F.rand(SEED) * shards).cast("long"))


def place_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    cluster: str | None = None, room: int = ROOM, per_source: int = PER_SOURCE,
                    groups: DataFrame | None = None) -> DataFrame:
    """(key, bin_id, start, words): the run of every document's words that each bin holds.

    The cluster column stands in ``docs`` or, if given, in ``groups``, beside
    the key; so whole texts needn't be joined. Without a cluster column,
    equal texts form a cluster. Null or empty texts have one row without a bin.
    Null sources and clusters count as values.
    """
    same = F.col(cluster).cast("string") if cluster else F.xxhash64(text)
    sized = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                        *([] if groups is not None else [same.alias("cluster")]), word_count(text).alias("size"))
    if groups is not None:
        sized = sized.join(groups.groupBy(F.col(key).alias("key")).agg(F.min(same).alias("cluster")), "key", "left")
    items = stored(sized.select("key", "source", "cluster", "size"), "packing-items")

    def pack(table: pa.Table) -> pa.Table:
        key_column, sources, clusters, sizes, shards = table.columns
        sizes = sizes.to_pylist()
        placed = best_fit(sizes, sources.to_pylist(), clusters.to_pylist(), room, per_source)
        first = shards[0].as_py() << 32
        rows = [(p.item, first + p.bin, p.start, p.words) for p in placed] + [
            (i, None, 0, 0) for i, size in enumerate(sizes) if not size]
        return pa.table([key_column.take(pa.array([r[0] for r in rows], pa.int64())),
                         *[pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 3)]],
                        ["key", "bin_id", "start", "words"])

    key_type = docs.schema[key].dataType.simpleString()
    return (_shard(items, "size").groupBy("_shard")
            .applyInArrow(pack, f"key {key_type}, bin_id bigint, start bigint, words bigint")
            .withColumnRenamed("key", key))


def shared_clusters(keys: Sequence[Hashable], texts: Sequence[str]) -> list[Hashable]:
    """One label for all rows that share a key or a text, directly or through other rows. Null keys aren't shared."""
    parent: dict[Hashable, Hashable] = {}

    def root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for key, text in zip(keys, texts):
        if key is not None:
            parent[root(("text", text))] = root(("key", key))
    return [root(("text", text)) for text in texts]


def pack_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               room: int = ROOM, per_source: int = PER_SOURCE) -> DataFrame:
    """(bin_id, n_words, keys, text): the packed sequences, documents parted by an empty line.

    ``docs`` is read from files. Texts without words add nothing to a sequence.
    Rows with one key are copies of one document, whole or cut short; they and
    equal texts never share a sequence.
    """
    key_type = docs.schema[key].dataType.simpleString()
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def cut(whole: str, start: int, words: int, size: int) -> str:
        if words == size:
            return whole
        spans = [m.span() for m in word.finditer(whole)][start:start + words]
        return whole[spans[0][0]:spans[-1][1]]

    def pack(table: pa.Table) -> pa.Table:
        keys, sources, texts, shards = (c.to_pylist() for c in table.columns)
        texts = [t or "" for t in texts]
        sizes = [len(t.encode().split()) for t in texts]
        bins: dict[int, list[Piece]] = {}
        for piece in best_fit(sizes, sources, shared_clusters(keys, texts), room, per_source):
            bins.setdefault(piece.bin, []).append(piece)
        return pa.table({
            "bin_id": pa.array([(shards[0] << 32) + b for b in bins], pa.int64()),
            "n_words": pa.array([sum(p.words for p in held) for held in bins.values()], pa.int64()),
            "keys": pa.array([[keys[p.item] for p in held] for held in bins.values()], pa.list_(table.schema.field(0).type)),
            "text": pa.array(["\n\n".join(cut(texts[p.item], p.start, p.words, sizes[p.item]) for p in held)
                              for held in bins.values()], pa.string())})

    rows = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    sharded = _shard(rows.withColumn("_chars", F.length("text")), "_chars").drop("_chars")
    return sharded.groupBy("_shard").applyInArrow(pack, f"bin_id bigint, n_words bigint, keys array<{key_type}>, text string")


def packing_job(spark, folder: str) -> DataFrame:
    """The sequence, and the place in it, of every run of words of all documents; near copies are kept apart."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return place_documents(docs, cluster="component_id", groups=near_duplicate_groups(docs))
