"""Near-duplicate vectors of one label, found by sorting them along random projections.

Every pass hashes each vector to the signs of its products with random
directions and sorts by these bits, the first ones first. Vectors that point
almost the same way share their first bits in most passes and so come to stand
close to each other; each is compared with a window of those after it. Links of
all passes are joined into groups. What a group links to what is then counted
inside it, so the windows decide only whether a group is found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import components
from campusflow.session import stored

#: Vectors are linked from this cosine on.
MIN_COSINE = 0.93
#: Following vectors with which each one is compared in a pass, at least.
WINDOW = 512
#: Share of the pairs just at the limit that some pass brings into one window, for evenly spread vectors.
RECALL = 0.999
#: Members of a group that are compared at once.
TILE_ROWS = 8192
#: Bits of a hash; with so many, only copies are alike in all.
BITS = 62
SEED = 17


def needed_passes(rows: int, min_cosine: float = MIN_COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair at the limit has stood in one window with the wanted probability.

    ``rows`` is the size of the largest label. A pair meets if it agrees in the
    bits that split the rows into stretches of a window.
    """
    bits = max(0.0, math.log2(max(rows, 1) / window))
    meets = (1 - math.acos(min_cosine) / math.pi) ** bits
    return 1 if meets >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, width, unit, digest): vectors scaled to length one; ``unit`` is null if one can't take part."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, widths, digests = [], [], []
            for values in batch.column(2).to_pylist():
                v = np.array(values if values and None not in values else [0.0], np.float64)
                largest = np.abs(v).max()
                if not 0 < largest < np.inf:
                    units.append(None), widths.append(None), digests.append(None)
                    continue
                v = v / largest  # squares of very long or short vectors would leave the range
                v = v / np.sqrt((v * v).sum()) + 0.0
                units.append(v), widths.append(len(v)), digests.append(hashlib.md5(v.tobytes()).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(widths, pa.int32()), pa.array(units, pa.list_(pa.float64())),
                 pa.array(digests, pa.binary())], ["id", "label", "width", "unit", "digest"])

    chosen = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    return chosen.mapInArrow(apply, f"id bigint, label {vectors.schema[label].dataType.simpleString()}, width int, "
                                    "unit array<double>, digest binary")


def window_links(units: np.ndarray, min_cosine: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted rows that join whatever their windows show to be near, at most two for each row."""
    links = []
    for at in range(0, len(units), window):
        block = units[at:at + 2 * window]
        a, b = np.nonzero(np.triu(block[:window] @ block.T >= min_cosine, 1))
        group = np.arange(len(block))
        while len(a):
            lower = np.minimum(group[a], group[b])
            if (group[a] == lower).all() and (group[b] == lower).all():
                break
            np.minimum.at(group, a, lower)
            np.minimum.at(group, b, lower)
        joined = np.flatnonzero(group != np.arange(len(block)))
        links.append((joined + at, group[joined] + at))
    return tuple(np.concatenate(side) for side in zip(*links))


def projection_links(classes: DataFrame, passes: int, min_cosine: float = MIN_COSINE, window: int = WINDOW,
                     seed: int = SEED) -> DataFrame:
    """(a, b): near pairs found in ``passes`` orders of the vectors.

    Pairs on two sides of a border between partitions are left to other passes,
    whose borders lie elsewhere.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in np.unique(batch.column(2).to_numpy()).tolist():
                part = batch.filter(pa.array(batch.column(2).to_numpy() == width))
                units = _matrix(part.column(3))
                for number in range(passes):
                    directions = np.random.default_rng((seed, number, width)).standard_normal((width, BITS))
                    code = (units @ directions > 0) @ (1 << np.arange(BITS)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(units), number), pa.int32()), pa.array(code, pa.int64()), *part.columns],
                        ["pass", "code", *part.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_order, held_ids, held = None, np.zeros(0, np.int64), np.zeros((0, 0))
        for batch in batches:
            order = list(zip(*(batch.column(c).to_pylist() for c in ("pass", "label", "width"))))
            cuts = [0, *(i for i in range(1, len(order)) if order[i] != order[i - 1]), len(order)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                ids, units = part.column("id").to_numpy(), _matrix(part.column("unit"))
                if order[begin] == held_order:
                    ids, units = np.concatenate([held_ids, ids]), np.concatenate([held, units])
                a, b = window_links(units, min_cosine, window)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])
                held_order, held_ids, held = order[begin], ids[-window:], units[-window:]

    kind = classes.schema["label"].dataType.simpleString()
    codes = classes.select("id", "label", "width", "unit").mapInArrow(
        hashed, f"pass int, code bigint, id bigint, label {kind}, width int, unit array<double>")
    order = ("pass", "label", "width", "code", "id")
    return codes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a bigint, b bigint")


def _with_core(members: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Mark members of large groups that lie within half the limit's angle of the group's middle.

    Any two of these are linked, so they need not be compared with each other.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    sized = members.join(sizes, "component")
    large = sized.where(F.col("size") > tile_rows)
    sums = large.select("component", F.posexplode("unit")).groupBy("component", "pos").agg(F.sum("col").alias("sum"))
    middles = sums.groupBy("component").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "sum"))), lambda x: x["sum"]).alias("middle"))
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    half = math.cos(math.acos(min_cosine) / 2) + 1e-9
    near = dot("unit", "middle") >= half * F.sqrt(dot("middle", "middle"))
    marked = large.join(middles, "component").withColumn("core", F.coalesce(near, F.lit(False))).drop("middle")
    return sized.where(F.col("size") <= tile_rows).withColumn("core", F.lit(False)).unionByName(marked)


def count_links(members: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(component, id, n_links): how many vectors each member is linked to, copies counted.

    Every member meets all members outside the core of its group, in tiles of
    bounded size; small groups share a tile.
    """
    marked = stored(_with_core(members, min_cosine, tile_rows), "vector-groups")
    groups = marked.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"), F.count_if(~F.col("core")).alias("outside"))
    placed = marked.join(groups, "component")
    tiles = lambda rows: F.greatest(F.ceil(F.col(rows) / tile_rows), F.lit(1)).cast("int")
    own = lambda rows: F.pmod(F.xxhash64("id"), tiles(rows)).cast("int")
    each = lambda rows: F.explode(F.sequence(F.lit(0), tiles(rows) - 1))
    shards = max(1, marked.count() // tile_rows)
    shard = F.pmod(F.xxhash64("component"), F.lit(shards)).cast("int").alias("shard")
    columns = ("component", "id", "copies", "core", "unit")
    outside = placed.where(~F.col("core")).select(shard, *columns, own("outside").alias("row"), each("size").alias("column"))
    all_ = placed.where("outside > 0").select(shard, *columns, own("size").alias("column"), each("outside").alias("row"))
    all_ = all_.toDF(*all_.columns)  # new names for the planner, as both sides stem from one table

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, counts, sides = [], [], []
        for table in (left, right):
            table = table.sort_by("component").combine_chunks()
            group = table["component"].to_numpy()
            sides.append((table, group, *np.unique(group, return_index=True)))
        (left, group, names, begins), (right, other, _, _) = sides
        for name, begin, end in zip(names, begins, [*begins[1:], len(group)]):
            a, b = np.searchsorted(other, [name, name + 1])
            if a == b:
                continue
            rows, columns = left.slice(begin, end - begin), right.slice(a, b - a)
            row_ids, column_ids = rows["id"].to_numpy(), columns["id"].to_numpy()
            near = _matrix(rows["unit"].combine_chunks()) @ _matrix(columns["unit"].combine_chunks()).T >= min_cosine
            near &= row_ids[:, None] != column_ids
            ids.append(row_ids)
            counts.append(near @ columns["copies"].to_numpy())
            core = columns["core"].to_numpy()  # the others are counted as rows
            ids.append(column_ids[core])
            counts.append(rows["copies"].to_numpy() @ near[:, core])
        none = [np.zeros(0, np.int64)]
        return pa.table([np.concatenate(ids or none), np.concatenate(counts or none)], ["id", "n"])

    keys = ("shard", "row", "column")
    met = (outside.groupBy(*keys).cogroup(all_.groupBy(*keys)).applyInArrow(compare, "id bigint, n bigint")
           .groupBy("id").agg(F.sum("n").alias("met")))
    in_core = F.when(F.col("core"), F.col("core_copies")).otherwise(F.col("copies")) - 1
    return placed.join(met, "id", "left").select("component", "id", (in_core + F.coalesce("met", F.lit(0))).alias("n_links"))


def vector_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                      min_cosine: float = MIN_COSINE, window: int = WINDOW, recall: float = RECALL,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """(key, n_links, component_id, kept): the links and the group of every vector; the smallest key of a group is kept.

    Only vectors of one label and one width are linked. Null vectors, those with
    only zeros or with null or non-finite components, and rows without a label
    or key are linked to nothing. Copies are compared once and linked with each
    other; rows that repeat a key count as copies too.
    """
    rows = stored(unit_vectors(vectors, key, vector, label), "unit-vectors")
    takes_part = F.col("unit").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
    same = ("label", "width", "digest")
    classes = stored(rows.where(takes_part).groupBy(*same, "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    largest = classes.groupBy("label", "width").count().agg(F.max("count")).scalar()
    passes = needed_passes(classes.select(largest).first()[0] if not classes.isEmpty() else 0, min_cosine, window, recall)
    groups = components(projection_links(classes, passes, min_cosine, window))
    members = classes.join(groups, F.col("id") == F.col("node")).select("component", "id", "copies", "unit")
    linked = count_links(members, min_cosine, tile_rows)
    per_class = classes.select(*same, "id", "copies").join(linked, "id", "left").select(
        *same, F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = rows.where(takes_part).select("id", *same).join(per_class, list(same)).select("id", "n_links", "component_id")
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def vector_duplicates_job(spark, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
