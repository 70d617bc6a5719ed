"""Near-duplicate documents by SimHash, found with a generalised pigeonhole search.

Two fingerprints are linked if they differ in at most ``max_distance`` bits.
The 64 bits are dealt into parts, and every part gets its own threshold. If the
thresholds add up to ``max_distance - parts + 1``, linked fingerprints agree
within the threshold in at least one part, so looking up each part finds every
link. Which bits share a part follows from how they correlate; the number of
parts and their thresholds follow from the candidates they are expected to
give, so the plan changes by itself as the collection grows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import components
from campusflow.llm.fingerprints import SHINGLE_WORDS, fingerprints
from campusflow.session import stored

#: Bits in which linked fingerprints may differ.
MAX_DISTANCE = 2
#: Fingerprints under one look-up value that are compared pair by pair. Larger
#: groups are linked through common neighbours instead, which is linear.
PAIRWISE_LIMIT = 64
BITS = 64


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bit_statistics(classes: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each pair of bits is set together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            rows += len(bits)
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_pydict({
            "i": pa.array([-1, *i.tolist()], pa.int32()), "j": pa.array([-1, *j.tolist()], pa.int32()),
            "n": pa.array([rows, *together[i, j].astype(int).tolist()], pa.int64())})

    found = classes.select("fp").mapInArrow(count, "i int, j int, n bigint").groupBy("i", "j").agg(F.sum("n").alias("n"))
    rows, together = 0, np.zeros((BITS, BITS))
    for i, j, n in found.collect():  # 2,081 rows at any size
        if i < 0:
            rows = n
        else:
            together[i, j] = together[j, i] = n
    return rows, together


def group_bits(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each bit beside those it correlates with most."""
    share = together / max(rows, 1)
    set_share = share.diagonal()
    spread = np.sqrt(np.maximum(set_share * (1 - set_share), 1e-9))
    alike = np.abs((share - np.outer(set_share, set_share)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for part in range(parts):
        room = -(-len(left) // (parts - part))
        group = [left.pop(0)]
        while len(group) < room:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def expected_costs(rows: int, together: np.ndarray, group: list[int], most: int) -> list[float]:
    """Rows looked up plus candidates met, if a part may differ in 0, 1, ... ``most`` bits."""
    differ = [1.0]
    for bit in group:
        p = together[bit, bit] / max(rows, 1)
        apart = 2 * p * (1 - p)
        differ = [(differ[k] if k < len(differ) else 0) * (1 - apart) + (differ[k - 1] * apart if k else 0)
                  for k in range(min(len(differ) + 1, most + 1))]
    return [rows * sum(math.comb(len(group), k) for k in range(t + 1)) + rows * rows / 2 * sum(differ[:t + 1])
            for t in range(most + 1)]


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of -1 (part not looked up) or more that add up to ``total`` at the lowest cost.

    Dynamic programming over the parts: ``best`` holds, for each sum reached so
    far, the cheapest way to reach it.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for threshold, more in enumerate([0.0, *part], start=-1):
                option = (cost + more, [*chosen, threshold])
                if so_far + threshold not in reached or option < reached[so_far + threshold]:
                    reached[so_far + threshold] = option
        best = reached
    return best[total]


def search_plan(rows: int, together: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """(mask of the part's bits, threshold) of every part that is looked up."""
    plans = []
    for parts in range(1, max_distance + 3):
        groups = group_bits(rows, together, parts)
        costs = [expected_costs(rows, together, g, max_distance) for g in groups]
        cost, thresholds = allocate_thresholds(costs, max_distance - parts + 1)
        plans.append((cost, [(sum(1 << b for b in g), t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans)[1]


def _flips(mask: int, most: int) -> list[int]:
    """Every way to flip up to ``most`` bits of the mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(c)) for k in range(most + 1) for c in itertools.combinations(bits, k)]


def fingerprint_links(classes: DataFrame, max_distance: int = MAX_DISTANCE,
                      pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """(a, b): links that join all fingerprints within ``max_distance`` bits, directly or in steps.

    ``classes`` holds each fingerprint once, as (fp, id).
    """
    plan = search_plan(*bit_statistics(classes), max_distance)
    entry = lambda part, mask, flip: F.struct(
        F.lit(part).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(flip)).alias("value"))
    stored_under = F.array(*[entry(part, mask, 0) for part, (mask, _) in enumerate(plan)])
    index = classes.select("fp", "id", F.explode(stored_under).alias("at")).select("fp", "id", "at.*")
    probes = index
    if any(threshold for _, threshold in plan):
        looked_up = F.array(*[entry(part, mask, flip) for part, (mask, t) in enumerate(plan) for flip in _flips(mask, t)])
        probes = classes.select("fp", "id", F.explode(looked_up).alias("at")).select("fp", "id", "at.*")

    crowded = stored(index.groupBy("part", "value").count().where(F.col("count") > pairwise_limit)
                     .select("part", "value"), "crowded")
    left = probes.join(crowded, ["part", "value"], "left_anti").select("part", "value", F.col("fp").alias("fp_a"), F.col("id").alias("a"))
    right = index.join(crowded, ["part", "value"], "left_anti").select("part", "value", F.col("fp").alias("fp_b"), F.col("id").alias("b"))
    close = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_distance
    pairs = left.join(right, ["part", "value"]).where((F.col("fp_a") != F.col("fp_b")) & close).select("a", "b")
    if crowded.isEmpty():
        return pairs

    # Fingerprints within 2r bits meet in one that is within r bits of both (for
    # odd distances one side goes a step further), so members of a crowded group
    # are linked to the smallest member that reaches the same meeting point.
    members = probes.join(crowded, ["part", "value"], "left_semi").select("fp", "id").distinct()
    every, near = (1 << BITS) - 1, max_distance // 2
    meet = lambda reach: members.select("id", F.explode(F.array(*[
        F.col("fp").bitwiseXOR(F.lit(flip)) for flip in _flips(every, reach)])).alias("point"))
    centres = meet(near).groupBy("point").agg(F.min("id").alias("centre"))
    through = meet(max_distance - near).join(centres, "point").where("id != centre").select(
        F.col("id").alias("a"), F.col("centre").alias("b"))
    return pairs.union(through)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fp, component_id): every document with its fingerprint and the smallest key it is linked to.

    A null text counts as empty; texts without words share fingerprint zero and
    so form one group. Rows that repeat a key count as one document. An empty
    table gives an empty result.
    """
    prints = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min(key).alias("id")).where("id IS NOT NULL"), "fingerprint-classes")
    groups = components(fingerprint_links(classes, max_distance))
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp", "left").select(key, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep of each group the document with the smallest key, with all its columns.

    Rows without a key belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_distance)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti").select(docs.columns)


def near_duplicates_job(spark, folder: str) -> DataFrame:
    """Near-duplicate group and fingerprint (16 hex digits) of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
