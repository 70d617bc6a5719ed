"""Source mixing: targets by pouring words out step by step, budgets kept, same result for other partitions."""

import pytest

from campusflow.llm import mixing
from text_rows import ODD, documents


def plain_targets(sizes: dict, epochs: int = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > epochs * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = epochs * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def rows():
    return [*ODD, *((100 + i, "w " * (i % 37), ("tiny", "huge", "mid", None)[0 if i < 9 else 1 + i % 17 % 3]) for i in range(3_000))]


def test_targets_and_budgets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    found = mixing.words_taken(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    words = {i: len((t or "").encode().split()) for i, t, _ in rows}
    for r in found:
        assert r["size"] == words[r.doc_id] and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 1 + max(words.values()) * (s is None) for s in sizes)


def test_partitions_do_not_matter(spark, rows):
    docs = documents(spark, rows)
    first, second = (sorted(map(tuple, mixing.words_taken(d).collect()), key=str) for d in (docs, docs.repartition(7)))
    assert first == second


def test_mixed_documents_hold_what_was_taken(spark, rows):
    docs = documents(spark, [r for r in rows if r[0] != 5])
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs).collect() if r.taken}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    held = {}
    for r in mixed.collect():
        assert r.n_chars == len(r.text) and r.key == "key"
        held[r.doc_id] = held.get(r.doc_id, 0) + len(r.text.encode().split())
    assert held == taken


def test_empty_and_wordless_tables(spark):
    for rows in ([], ODD[:3]):
        docs = documents(spark, rows)
        assert all(r.taken == 0 for r in mixing.words_taken(docs).collect()) and mixing.words_taken(docs).count() == len(rows)
        assert mixing.mix_documents(docs).count() == 0
