"""Quality rules: clean a text line by line, then judge what is left of it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campusflow.llm.staging import map_texts

# Limits on the whole text.
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: Share of a text's characters that its bad lines may hold.
MAX_LOST = 0.4

# Limits on a line. Symbols and separators are judged by their share of the words.
SYMBOLS = b"#*$%&|<>"
MAX_SYMBOLS_PER_WORD = 0.3
MAX_CAPITALS = 0.6
CAPITALS_FROM_LETTERS = 20
UNPUNCTUATED_WORDS = 40
ENDING = re.compile(r"[.!?…。！？:;,\"'”»)\]]")
# Phrases of site furniture; a short line that holds one is no text.
FURNITURE = re.compile(r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
                       r"|sign in|log ?in|subscribe now|skip to content|back to top|read more|share this|all rights reserved)\b")
FURNITURE_WORDS = 12

_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))


class Report(NamedTuple):
    """What the rules measured in one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    lost: float
    kept: bool
    lines: list[bytes]


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words which the text holds at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Number the runs of 2, 4, 8, ... words by pairs of shorter ones, which is exact.
    reach, runs = 1, ids
    while reach < window:
        step = min(reach, window - reach)
        pairs = runs[:-step] * (int(runs.max()) + 1) + runs[step:]
        _, runs = np.unique(pairs, return_inverse=True)
        reach += step
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def line_is_bad(line: bytes, words: int) -> bool:
    """Whether a line breaks a rule on symbols, capitals, punctuation or site furniture."""
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if symbols > MAX_SYMBOLS_PER_WORD * words and symbols > 1:
        return True
    letters = len(line) - len(line.translate(None, _LETTERS))
    if letters >= CAPITALS_FROM_LETTERS and len(line) - len(line.translate(None, _CAPITALS)) > MAX_CAPITALS * letters:
        return True
    if words >= UNPUNCTUATED_WORDS or words <= FURNITURE_WORDS:
        text = line.decode("utf-8", "replace")
        return not ENDING.search(text) if words >= UNPUNCTUATED_WORDS else bool(FURNITURE.search(text))
    return False


def review(text: bytes, max_lost: float = MAX_LOST) -> Report:
    """Apply all rules to one UTF-8 text. Lines without a word are neither good nor bad."""
    words = text.split()
    lines, seen, good = text.split(b"\n"), set(), []
    repeats = lost = total = 0
    for line in lines:
        n = len(line.split())
        if not n:
            good.append(line)
            continue
        total += len(line)
        again = line in seen
        repeats += again
        seen.add(line)
        if again or line_is_bad(line, n):
            lost += len(line)
        else:
            good.append(line)
    chars = sum(map(len, words))
    if not text.isascii():  # bytes that continue a code point don't count
        chars -= len(text) - len(text.decode("utf-8", "replace"))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    share = lost / total if total else 0.0
    return Report(len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), repeats, repeated,
                  failed, share, not failed and share <= max_lost, good)


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Measures and verdict per document. A null text counts as empty, and empty texts fail."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")

    def of_batch(texts: list[bytes]) -> dict[str, object]:
        reports = [review(t, max_lost) for t in texts]
        return {name: [getattr(r, name) for r in reports] for name in names}

    return map_texts(docs, key, text, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, kept boolean, lost double", of_batch)


def clean_documents(docs: DataFrame, text: str = "text", length: str = "n_chars", max_lost: float = MAX_LOST) -> DataFrame:
    """The documents that pass, in their own columns, without their bad lines.

    The length column, if there is one, follows the text. Null and empty texts go.
    """
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [review((t or "").encode(), max_lost) for t in batch.column(names.index(text)).to_pylist()]
            kept = [r for r in reports if r.kept]
            columns = dict(zip(names, batch.filter(pa.array([r.kept for r in reports], pa.bool_())).columns))
            old = columns[text].to_pylist()
            new = [b"\n".join(r.lines).decode() for r in kept]
            columns[text] = pa.array(new, columns[text].type)
            if length in columns:
                columns[length] = pa.array([n if a == b else len(b) for n, a, b in zip(columns[length].to_pylist(), old, new)],
                                           columns[length].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(apply, docs.schema)


def quality_rules_job(spark, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
