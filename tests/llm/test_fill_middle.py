"""Fill-in-middle texts against slicing plain strings, and rebuilt from what was made of them."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from campusflow.llm import fill_middle
from text_rows import ODD, documents

MADE_UP = [(100 + i, t, "a") for i, t in enumerate(
    ["ж漢\U0001f600a " * 3_000, "<P> in a text", "a<M>b", "<", ">", "<P", "P><S", "x" * 4096, "ж" * 2048, " a b", "a  b ", *["short text <"] * 60])]


def plain_result(key: int, text: str | None) -> tuple:
    """(n, form, prefix, middle, output) by slicing the string."""
    text = text or ""
    drawn = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(drawn[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    spm = h[3] % 100 < 20
    return len(text), "spm" if spm else "psm", a, b - a, f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_like_strings_and_can_be_rebuilt(spark):
    rows = ODD + MADE_UP
    found = fill_middle.fill_in_middle(documents(spark, rows)).withColumn("restored", fill_middle.restored()).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for row in found:
        assert tuple(row)[1:6] == plain_result(row.doc_id, texts[row.doc_id])
        assert row.restored == (texts[row.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("words", [False, True])
def test_every_cut_of_a_text_of_many_blocks(monkeypatch, words):
    monkeypatch.setattr(fill_middle, "BLOCK_BYTES", 7)
    draw = random.Random(3)
    for _ in range(60):
        text = "".join(draw.choices("ab ж漢\U0001f600\n ", k=draw.randint(0, 60)))
        starts = [m.start() for m in re.finditer(r"[^ \n]+", text)] if words else list(range(len(text)))
        tree = fill_middle.UnitTree(text.encode(), words)
        assert tree.units == len(starts)
        for units in range(len(starts) + 1):
            chars = 0 if units == 0 else len(text) if units == len(starts) else starts[units]
            assert tree.find(units) == (len(text[:chars].encode()), chars)


def test_words_stay_whole_and_other_marks_work(spark):
    docs = documents(spark, [(i, f"one two three four {i}", "a") for i in range(40)])
    marks = ("[[a]]", "[[b]]", "[[c]]")
    made = fill_middle.fill_in_middle(docs, words=True, seed=5, plain_percent=0, suffix_first_percent=100, marks=marks)
    rows = made.withColumn("restored", fill_middle.restored(marks=marks)).collect()
    for row in rows:
        assert row.form == "spm" and row.n_units == 5 and row.restored == f"one two three four {row.doc_id}"
        parts = re.split(r"\[\[.]]", row.output)[1:]
        assert all(not part or part.endswith(" ") or row.restored.endswith(part) for part in parts)
    assert made.where(F.col("prefix_chars") > 0).count() > 0


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(documents(spark, [])).count() == 0
