"""Quality rules: measures against plain counting, and which lines and documents go."""

import random

from campusflow.llm import quality_rules as qr
from text_rows import ODD, documents

PROSE = """In the first year the village built a mill beside the old road, and people came from the hills to see it.
The second winter was long, so the miller lent his barn to the school, which had lost its roof in a storm.
Nobody asked for rent. When spring came, the children painted the barn doors green as a way of saying thanks."""


def plain_measures(text: str | None) -> tuple[int, ...]:
    split = lambda s: [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in s).split(" ") if w]
    words = split(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(often))


def test_measures_match_plain_counting(spark):
    draw = random.Random(1)
    rows = [r for r in ODD if r[0] != 4] + [(100 + i, "".join(draw.choices(["a ", "b ", "é\n", "#$", " \x85", "c\x0b"], k=i * 4)), "a") for i in range(60)]
    found = {r.doc_id: r for r in qr.judge_documents(documents(spark, rows)).collect()}
    for i, text, _ in rows:
        measures = plain_measures(text)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures, text
        assert r.base_failed == (measures[0] < 20 or 100 * measures[4] > 30 * measures[0])
        assert not (r.base_failed and r.kept)


def test_bad_lines_go_and_prose_stays(spark):
    menu = "Accept all cookies\n"
    rows = [(1, menu + PROSE, "a"), (2, PROSE, "a"), (3, "\n".join(line.upper() for line in PROSE.split("\n")), "a"), (4, None, "a"), (5, "", "a")]
    docs = documents(spark, rows)
    kept = {r.doc_id: r for r in qr.clean_documents(docs).collect()}
    assert set(kept) == {1, 2}
    assert kept[1].text == kept[2].text == PROSE and kept[1].n_chars == len(PROSE)
    assert qr.clean_documents(docs).columns == docs.columns
    assert qr.clean_documents(docs.limit(0)).count() == qr.judge_documents(docs.limit(0)).count() == 0


def test_furniture_is_told_from_words_that_hold_it():
    for line in (b"The new design in blue was loved by all.", b"I wrote a blog in May.", b"They catalog inks by colour."):
        assert not qr.line_is_bad(line, len(line.split()))
    for line in (b"Sign in", b"Log in or register", b"LOGIN", b"Home | log in"):
        assert qr.line_is_bad(line, len(line.split()))
