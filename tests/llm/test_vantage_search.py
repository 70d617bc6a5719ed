"""Neighbour search: exact with factor 1, good recall below it, ties and odd vectors."""

import numpy as np
import pytest

from campusflow.llm import vantage_search as vs


def exact(rows: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    def best(q: int) -> list[tuple[int, float]]:
        products = [(-float((np.array(v) * np.array(rows[q])).sum()), i) for i, v in rows.items() if i != q]
        return [(i, -p) for p, i in sorted(products)[:k]]
    return {q: best(q) for q in queries}


def searched(df, k: int, factor: float) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for r in sorted(vs.search_neighbours(df, df.where("vec_id % 20 = 0"), k=k, factor=factor).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.fixture()
def small_shards(monkeypatch):
    for name, value in (("SHARD_ROWS", 700), ("BLOCK_QUERIES", 40), ("LEAF_ROWS", 16)):
        monkeypatch.setattr(vs, name, value)


def test_factor_one_is_exact_with_ties_and_copies(spark, small_shards):
    draw = np.random.default_rng(2)
    rows = {i: draw.integers(-2, 3, 6).astype(float).tolist() for i in range(2_000)}  # few values, so many ties
    rows = {i: v for i, v in rows.items() if any(v)}
    df = spark.createDataFrame(list(rows.items()), "vec_id bigint, embedding array<double>")
    queries = [i for i in rows if i % 20 == 0]
    assert searched(df, 5, 1.0) == exact(rows, queries, 5)


def made_up_vectors(kind: str) -> np.ndarray:
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(2_000, 24))
    if kind == "clustered":
        vectors = vectors[draw.integers(0, 40, len(vectors))] + 0.1 * vectors
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if kind == "log-normal lengths":
        vectors *= draw.lognormal(sigma=1.5, size=len(vectors))[:, None]
    if kind == "one very long":
        vectors[7] *= 1e9
    if kind == "one component near the limit":
        vectors[7, 0] = 1e200
    return vectors


@pytest.mark.parametrize("kind", ["unit", "clustered", "log-normal lengths", "one very long", "one component near the limit"])
def test_recall_with_tuned_pruning_and_exact_search(spark, small_shards, kind):
    rows = {i: v.tolist() for i, v in enumerate(made_up_vectors(kind))}
    df = spark.createDataFrame(list(rows.items()), "vec_id bigint, embedding array<double>")
    wanted = exact(rows, [i for i in rows if i % 20 == 0], 20)
    for factor, least in ((None, 0.9), (1.0, 1.0)):
        found = searched(df, 20, factor)
        hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
        assert hits >= least * 20 * len(wanted)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [1.0, 1.0]), (7, [1.0, -1.0]), (20, None), (40, [2.0, 0.0]), (8, [1.0]), (60, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert searched(df, 20, 1.0) == {0: [(40, 2.0), (6, 1.0), (7, 1.0)], 40: [(0, 2.0), (6, 2.0), (7, 2.0)]}
    assert searched(df.limit(0), 20, 1.0) == {}
