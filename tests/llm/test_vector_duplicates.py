"""Near-duplicate vectors against the cosines of all pairs."""

import math

import numpy as np
import pytest

from campusflow.llm import vector_duplicates as vd

ODD_VECTORS = [
    (9001, None, 1), (9002, [0.0] * 8, 1), (9003, [1.0, None] * 4, 1), (9004, [1.0, float("nan")] * 4, 1), (9005, [float("inf")] * 8, 1),
    (9006, [], 1), (9007, [1e300] * 8, 7), (9008, [1e-300] * 8, 7), (9009, [2.0] * 8, None), (9010, [2.0] * 8, None), (9011, [1.0] * 3, 7),
    (9012, [1.0] * 8, 7), (9013, [1.0] * 8, 7), (9014, [-1.0] * 8, 7), (9015, [1.0] * 8, 8),
]


def made_up_vectors() -> list[tuple]:
    """Made-up groups from tight to loose, of two to 150 vectors, among vectors that stand alone."""
    draw = np.random.default_rng(4)
    rows = []
    for size, spread in [(2, 0.05)] * 20 + [(2, 0.13)] * 20 + [(40, 0.1), (150, 0.03), (150, 0.12), (1, 1.0)] * 2 + [(1, 1.0)] * 300:
        centre, label = draw.standard_normal(8), int(draw.integers(0, 3))
        for _ in range(size):
            vector = (centre / np.linalg.norm(centre) + spread * draw.standard_normal(8)) * draw.choice([0.01, 1.0, 1000.0])
            rows.append((len(rows) * 7 % 5003, vector.tolist(), label))
    return rows + [(6000 + i, rows[i][1], rows[i][2]) for i in range(0, 200, 3)]  # exact copies


def plain_result(rows: list[tuple], limit: float) -> dict[int, tuple[int, int]]:
    """(links, smallest key that can be reached) by comparing every pair."""
    good = [(i, np.array(v) / max(map(abs, v)), label) for i, v, label in rows
            if v and label is not None and None not in v and all(map(math.isfinite, v)) and any(v)]
    group, links = {r[0]: r[0] for r in rows}, {r[0]: [] for r in rows}
    for n, (i, v, label) in enumerate(good):
        for j, w, other in good[n + 1:]:
            if label == other and len(v) == len(w) and v @ w / math.sqrt((v @ v) * (w @ w)) >= limit:
                links[i].append(j)
                links[j].append(i)
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            low = min([group[i], *(group[j] for j in near)])
            changed |= low < group[i]
            group[i] = low
    return {i: (len(links[i]), group[i]) for i in links}


@pytest.mark.parametrize("tile_rows,window", [(8192, 512), (30, 64)])
def test_links_and_groups_match_all_pairs(spark, tile_rows, window):
    rows = made_up_vectors() + ODD_VECTORS
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = vd.vector_duplicates(table, tile_rows=tile_rows, window=window).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_result(rows, vd.MIN_COSINE)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_passes_grow_with_the_table():
    assert vd.needed_passes(0) == vd.needed_passes(512) == 1
    assert 1 < vd.needed_passes(10_000) < vd.needed_passes(10_000_000) < 100


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vd.vector_duplicates(empty).count() == 0
    rows = [(1, [1.0, 0.0], "a", 5), (2, [1.0, 0.01], "a", 5), (2, [1.0, 0.01], "a", 5), (None, [1.0, 0.0], "a", 5)]
    table = spark.createDataFrame(rows, "id bigint, unit array<float>, component string, size int")
    found = vd.vector_duplicates(table, "id", "unit", "component").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 0, None, True)]
