"""Secrets in texts: fixed patterns, and strings that look random to a character model.

Two first-order Markov models of characters are trained from labelled strings,
one from random strings, one from ordinary identifiers and words. A long string, or a
stretch of it, is taken for a secret if the first explains it better by a clear margin.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.staging import map_texts

#: Kinds of finding, in the order in which they are listed at equal positions.
KINDS = ("assign", "access", "hex", "random")

# A value given to a name that promises a secret; access key ids; long hexadecimal runs.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGN_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24

#: What the character models judge: unbroken strings of at least this length.
STRING_CHARS = 16
STRING = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % STRING_CHARS)
# Without digits, names such as WebGLRenderer come close to random strings, so more is asked for.
LETTERS_MARGIN = 2.2
CASE_CHANGE = re.compile(r"[a-z](?=[A-Z])")
CASE_CHANGES = 3
WORD_REST = re.compile(r"[A-Za-z0-9]*")
#: Log-likelihood ratio that a secret exceeds, in nats, in all and per character.
MARGIN, MARGIN_PER_CHAR = 20.0, 1.5

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_INDEX = np.full(128, -1)
_INDEX[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))
START = len(ALPHABET)

#: Documents from which words are taken as samples of ordinary strings, about.
SAMPLE_DOCUMENTS = 2_000
#: Generated random strings per alphabet (hexadecimal in both cases, letters and digits, base 64).
SAMPLE_STRINGS = 500


def _transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows another in all the strings; the first one follows START."""
    kept = (re.sub(r"[^A-Za-z0-9+/_=-]", "", s) for s in strings)
    codes = _INDEX[np.frombuffer(("\0" + "\0".join(kept)).encode("ascii"), np.uint8)]
    codes[codes < 0] = START
    counts = np.bincount(codes[:-1] * (START + 1) + codes[1:], minlength=(START + 1) ** 2)
    return counts.reshape(START + 1, START + 1)[:, :START]


def random_strings(per_alphabet: int = SAMPLE_STRINGS, seed: int = 7) -> list[str]:
    """Samples of random strings, the same at every call."""
    draw = random.Random(seed)
    alphabets = ("0123456789abcdef", "0123456789ABCDEF", ALPHABET[:62], ALPHABET[:64])
    return ["".join(draw.choices(a, k=draw.randint(16, 48))) for a in alphabets for _ in range(per_alphabet)]


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every transition, from labelled strings (sample, is_random).

    Characters outside the models' alphabet are left out, as are null samples.
    Without samples of a class its characters count as equally likely.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, START + 1, START), np.int64)
        for batch in batches:
            for label in (False, True):
                chosen = batch.filter(pa.compute.equal(batch.column(1), label))
                totals[int(label)] += _transitions(chosen.column(0).to_pylist())
        label, a, b = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label == 1), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(totals[label, a, b])],
            ["is_random", "a", "b", "n"])

    counted = (samples.where("sample IS NOT NULL AND is_random IS NOT NULL").select("sample", "is_random")
               .mapInArrow(count, "is_random boolean, a int, b int, n bigint")
               .groupBy("is_random", "a", "b").agg(F.sum("n").alias("n")))
    counts = np.full((2, START + 1, START), 0.5)
    for is_random, a, b, n in counted.collect():  # at most 2 x 68 x 67 rows
        counts[int(is_random), a, b] += n
    shares = np.log(counts / counts.sum(axis=2, keepdims=True))
    return shares[1] - shares[0]


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training samples (sample, is_random): words of about ``documents`` texts, and random strings.

    Texts are chosen by their keys, so copies of one text don't crowd the sample.
    Words with a digit are left out, as they may be secrets. Pairs of words are
    joined the way identifiers are, some with a number at the end.
    """
    share = min(1.0, documents / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))
    words = chosen.select(F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z]{3,} [A-Za-z]{3,}"), 0)).alias("w"))
    number = F.pmod(F.xxhash64("w"), F.lit(2100)).cast("string")
    joined = F.regexp_replace("w", " ", "_")
    forms = F.array(joined, F.concat(F.regexp_replace(F.initcap("w"), " ", ""), number),
                    F.upper(joined), F.concat(F.lower(F.regexp_replace("w", " ", "-")), F.lit("-"), number))
    ordinary = words.select(F.explode(forms).alias("sample"), F.lit(False).alias("is_random"))
    rand = docs.sparkSession.createDataFrame([(s, True) for s in random_strings()], "sample string, is_random boolean")
    return ordinary.union(rand)


def randomness(candidate: str, ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every character: positive if it looks more random than ordinary."""
    codes = _INDEX[np.frombuffer(candidate.encode("ascii"), np.uint8)]
    return ratios[np.concatenate(([START], codes[:-1])), codes]


def _margin(string: str) -> float:
    """Nats per character that a random string exceeds. Only digits, or letters that hardly change their case, are never random."""
    if any(c.isdigit() for c in string):
        return math.inf if string.isdigit() else MARGIN_PER_CHAR
    return LETTERS_MARGIN if len(CASE_CHANGE.findall(string)) >= CASE_CHANGES else math.inf


def _word_start(string: str, at: int, least: int) -> int:
    while at > least and string[at - 1].isalnum():
        at -= 1
    return at


def random_stretches(candidate: str, ratios: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of what looks random in an unbroken string: all of it, or the words that hold such a stretch.

    Stretches of the largest sum are found in one pass. One ends where the sum
    has fallen by the margin, so several secrets in a string are told apart.
    """
    scores = randomness(candidate, ratios)
    if scores.sum() > max(MARGIN, _margin(candidate) * len(candidate)):
        return [(0, len(candidate))]
    found: list[tuple[int, int]] = []
    start = end = judged = 0  # words up to ``judged`` are done
    total = best = 0.0
    for i, score in enumerate([*scores.tolist(), -np.inf]):
        total += score
        if total > best:
            best, end = total, i + 1
        elif total <= 0 or total < best - MARGIN:
            if end > judged and best > max(MARGIN, MARGIN_PER_CHAR * (end - start)):
                # The ends of a secret may look ordinary, so whole words are taken.
                begin = _word_start(candidate, start, judged)
                judged = WORD_REST.match(candidate, end).end()
                held = candidate[begin:judged]
                margin = _margin(held)
                if len(held) >= STRING_CHARS and (margin == MARGIN_PER_CHAR or scores[begin:judged].mean() > margin):
                    found.append((begin, judged))
            start, total, best = i + 1, 0.0, 0.0
    return found


def find_secrets(text: str, ratios: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, index of kind, end, start of the value) of every finding, in text order.

    The patterns are matched from the left without overlap, each by itself. The
    character models add random strings, or parts of strings, that no pattern found.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    strings = list(STRING.finditer(text))
    if strings:  # whatever the next two patterns accept holds such a string
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
        if any(len(m[0]) >= HEX_CHARS for m in strings):
            found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= HEX_CHARS]
    known = sorted((s, e) for s, _, e, _ in found)
    begun = reach = 0  # findings that begin before the string ends, and how far they reach
    for m in strings:
        at, end = max(m.start(), reach), m.end()
        pieces = []  # what the patterns left of the string
        while begun < len(known) and known[begun][0] < end:
            pieces.append((at, known[begun][0]))
            at = reach = max(at, known[begun][1])
            begun += 1
        for at, end in [*pieces, (at, end)]:
            if end - at >= STRING_CHARS and _margin(text[at:end]) < math.inf:
                found += [(at + a, 3, at + b, at + a) for a, b in random_stretches(text[at:end], ratios)]
    return sorted(found)


def _joined(found: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in found)


def scan_secrets(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings per document: counts per pattern, a digest of the patterns' spans, and all spans.

    Spans read kind:start:end in code points, the end exclusive. A null text
    counts as empty; every row gives one row.
    """
    def of_batch(texts: list[bytes]) -> dict[str, object]:
        found = [find_secrets(t.decode("utf-8", "replace"), ratios) for t in texts]
        counts = [Counter(f[1] for f in one) for one in found]
        return {
            **{f"n_{KINDS[k]}": [c[k] for c in counts] for k in range(4)},
            "base_sha256": [hashlib.sha256(_joined([f for f in one if f[1] < 3]).encode()).hexdigest() for one in found],
            "spans": [_joined(one) for one in found]}

    return map_texts(docs, key, text, "n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, "
                     "base_sha256 string, spans string", of_batch)


def redact(text: str, ratios: np.ndarray, mark: str = "[SECRET]") -> str:
    """The text with the value of every secret replaced; overlapping findings become one mark."""
    pieces, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in find_secrets(text, ratios)):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The same rows and columns, with secrets replaced and the length column, if any, following.

    Null texts stay null; rows without a secret stay as they are.
    """
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(names.index(text)).to_pylist()
            new = [t if t is None else redact(t, ratios) for t in old]
            columns = dict(zip(names, batch.columns))
            columns[text] = pa.array(new, columns[text].type)
            if length in columns:
                kept = columns[length].to_pylist()
                columns[length] = pa.array([n if a is None or a == b else len(b) for n, a, b in zip(kept, old, new)],
                                           columns[length].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(apply, docs.schema)


def secrets_job(spark, folder: str) -> DataFrame:
    """Secrets in every document, found by patterns and by models trained on the same collection."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_secrets(docs, train(labelled_strings(docs)))
