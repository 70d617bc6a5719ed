"""Runs of repeated words against trying every start and period."""

import hashlib
import random
from itertools import chain

import numpy as np
import pytest

from campusflow.llm import repeated_runs as rr
from text_rows import ODD, documents


def plain_runs(words: list, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((s, length, q) for (s, length), q in found.items())


def triples(runs: rr.Runs) -> list[tuple[int, int, int]]:
    return list(zip(*(x.tolist() for x in runs)))


def made_up_texts() -> list[list[bytes]]:
    draw = random.Random(12)
    texts = [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 300, [b"a", b"b"] * 40, ([b"a"] * 7 + [b"b"]) * 9]
    for letters in (1, 2, 2, 3, 5):
        for _ in range(40):
            base = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(1, 12))]
            words = list(chain(*(draw.choice([base, base * draw.randint(2, 9), [b"x"], base[::-1]]) for _ in range(draw.randint(1, 8)))))
            texts.append(words[draw.randrange(3):])
    for _ in range(3):  # Fibonacci words hold many squares
        a, b = [b"a"], [b"a", b"b"]
        for _ in range(9):
            a, b = b, b + a
        texts.append(b * 5)
    return texts


@pytest.mark.parametrize("limits", [(6, 4), (1, 2), (8, 3)])
def test_runs_match_trying_everything(monkeypatch, limits):
    monkeypatch.setattr(rr, "STEP", 500)
    texts = made_up_texts()
    for words, runs in zip(texts, rr.runs_of_texts(texts, *limits)):
        assert triples(runs) == plain_runs(words, *limits), words


def test_suffixes_are_ordered_with_their_common_prefixes():
    draw = np.random.default_rng(1)
    for n in (1, 2, 50, 200):
        words = np.append(draw.integers(0, 3, n), 9)
        order, rank, shared = rr.suffix_array(words)
        suffixes = [tuple(words[i:]) for i in range(len(words))]
        assert order.tolist() == sorted(range(len(words)), key=suffixes.__getitem__) and (rank[order] == np.arange(len(words))).all()
        for i, (a, b) in enumerate(zip(order, order[1:]), start=1):
            assert shared[i] == next(k for k, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y)


def test_documents_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(rr, "BATCH_WORDS", 40)
    again = "call now  " * 30 + "\nthe end\x0bthe end the end the end the end"
    rows = [r for r in ODD if r[0] != 4] + [(50, again, "a"), (51, "no no no no no no", "a"), (52, "no " * 5, "a")]
    found = rr.repeated_runs(documents(spark, rows))
    texts = {i: (t or "").encode().split() for i, t, _ in rows}
    report = {r.doc_id: r for r in rr.run_report(found).collect()}
    assert len(report) == len(texts)
    for row in found.collect():
        words = texts[row.doc_id]
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed.encode() == kept
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        assert tuple(report[row.doc_id])[1:] == (
            len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4),
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    assert report[51].length == 6 and report[52].n_runs == 0


def test_empty_table_and_a_very_long_text(spark):
    assert rr.repeated_runs(documents(spark, [])).count() == 0
    words = [b"%d" % (i % 9973) for i in range(100_000)]
    assert triples(rr.runs_of_texts([words])[0]) == [(0, 100_000, 9973)]
    assert triples(rr.runs_of_texts([[b"spam"] * 50_000])[0]) == [(0, 50_000, 1)]
