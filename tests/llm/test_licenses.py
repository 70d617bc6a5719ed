"""Licence notices: names counted by hand, notices with changed words, odd rows."""

import re

from campusflow.llm.licenses import NOTICES, PARAGRAPHS, scan_licenses
from text_rows import ODD, documents

NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def plain_scan(text: str | None) -> tuple:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for label, name in NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_names_match_a_plain_scan(spark):
    rows = [*[r for r in ODD if r[0] != 5], (20, "MIT License, mit-license; Apache\nLicense! the GNU General Public License", "a"),
            (21, "mit license " * 50, "a"), (22, "smit license mit licenses general public mit license2", "a"), (23, "MİT LICENSE miT liCense", "a")]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text), i
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_notices_survive_small_changes(spark):
    notice = next(t.words for t in NOTICES if t.label == "bsd").split()
    changed = [*notice[:6], "any", *notice[6:12], *notice[13:]]
    halves = [*notice[:8], *["filler"] * 40, *notice[8:]]
    rows = [(1, "before " + " ".join(changed) + " after", "a"), (2, " ".join(halves), "a"), (3, " ".join(reversed(notice)), "a"),
            (4, "This text is licensed under cc-by-4.0 and nothing else", "a")]
    assert {r.doc_id: r.labels for r in scan_licenses(documents(spark, rows)).collect()} == {1: "bsd", 2: "", 3: "", 4: "cc-by"}


def test_each_paragraph_shows_its_licence(spark):
    rows = [(i, f"Before that. {t.words.capitalize()}, and so on.", "a") for i, t in enumerate(PARAGRAPHS)]
    rows += [(100, "// SPDX-License-Identifier: BSD-3-Clause\nint main;", "a"), (101, "# SPDX-License-Identifier: GPL-3.0-or-later", "a"),
             (102, "The software is provided by the town, as is the use of the hall, without any charge.", "a")]
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, rows)).collect()}
    assert found == {i: t.label for i, t in enumerate(PARAGRAPHS)} | {100: "bsd", 101: "gpl", 102: ""}


def test_repeated_phrases_do_not_fill_a_notice(spark):
    rows = [(1, "CC BY or CC BY-SA", "a"), (2, "the software license is here and " * 9 + "free of charge to any person or " * 9, "a"),
            (3, "cc by, cc by, cc by", "a"), (4, "cc by-nc", "a")]
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(spark, rows)).collect()}
    assert found == {1: ("cc-by-sa", 1.0), 2: ("", 0.0), 3: ("", 0.0), 4: ("cc-by-nc", 1.0)}


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
