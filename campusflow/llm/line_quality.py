"""Document quality from a conditional random field over lines.

A linear-chain model with the labels good and bad reads every line with
features of the line and of its neighbours. The marginal probability that a line
is good, weighted by the line's length, gives the document's score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.staging import map_texts

#: Labelled documents that the model is fitted on, about.
TRAINING_DOCUMENTS = 4_000
#: Lines in a training sequence; longer documents give several.
TRAINING_LINES = 48
#: Sequences that a document gives at most, spread evenly over it. So the driver never holds more than half a gigabyte.
TRAINING_STRETCHES = 8
STEPS, STEP_SIZE, SHRINKAGE = 150, 0.15, 1e-3
#: Score from which a document is taken for good.
THRESHOLD = 0.3

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>=+~^@{}[]_\\"
_EXCLAIM = b"!?"
_STOPS = b".,;:"
#: Features of one line; the model sees them for the line before and after, too.
LINE_FEATURES = 13


class Model(NamedTuple):
    """Weights of the features, and of good following good, good following bad, and so on."""

    weights: np.ndarray
    transitions: np.ndarray  # [label before, label], labels bad 0 and good 1


def _line_features(line: bytes, seen: set[bytes]) -> tuple[float, ...]:
    size = len(line) or 1
    words = line.split()
    n = len(words) or 1
    share = lambda chars: (len(line) - len(line.translate(None, chars))) / size
    letters = share(_LETTERS)
    distinct = len(set(words)) / n
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    # A long line repeats common words by nature, so its distinct share is judged by its length.
    return (1.0, math.log1p(len(words)) / 5, letters, share(_UPPER) / max(letters, 0.05), share(_DIGITS),
            min(1.0, 10 * share(_SYMBOLS)), min(1.0, 10 * share(_EXCLAIM)), min(1.0, 10 * share(_STOPS)),
            distinct, (1 - distinct) / math.log1p(n), repeats, float(line in seen), min(len(line) / n, 30) / 10)


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of every line with a word; a text without words has one empty line."""
    lines = [line for line in text.split(b"\n") if not line.isspace() and line] or [b""]
    own, seen = np.empty((len(lines), LINE_FEATURES)), set()
    for i, line in enumerate(lines):
        own[i] = _line_features(line, seen)
        seen.add(line)
    around = np.zeros((len(lines) + 2, LINE_FEATURES))
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), np.array([len(line) + 1.0 for line in lines])


def _sums(emission: np.ndarray, transitions: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of good against bad, for padded sequences [sequence, line]."""
    (bb, bg), (gb, gg) = transitions
    step = lambda odds, to_good, from_good, both, none: np.logaddexp(to_good, both + odds) - np.logaddexp(none, from_good + odds)
    forward, backward = np.zeros_like(emission), np.zeros_like(emission)
    forward[:, 0] = emission[:, 0]
    for t in range(1, emission.shape[1]):
        forward[:, t] = emission[:, t] + step(forward[:, t - 1], bg, gb, gg, bb)
    for t in range(emission.shape[1] - 2, -1, -1):
        ahead = step(backward[:, t + 1] + emission[:, t + 1], gb, bg, gg, bb)
        backward[:, t] = np.where(mask[:, t + 1], ahead, 0.0)
    return forward, backward


def good_shares(emission: np.ndarray, transitions: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Marginal probability of good for every line."""
    forward, backward = _sums(emission, transitions, mask)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))


def fit(sequences: list[tuple[np.ndarray, int, int]]) -> Model:
    """Fit the model to (line features, label of all these lines, lines of the whole document).

    Gradient steps on the likelihood: what the labels show minus what the
    marginals expect. Without sequences of both labels every line scores by
    the label there is, or one half.
    """
    width = 3 * LINE_FEATURES
    weights, transitions = np.zeros(width), np.zeros((2, 2))
    if not sequences:
        return Model(weights, transitions)
    longest = max(len(rows) for rows, _, _ in sequences)
    x = np.zeros((len(sequences), longest, width))
    mask = np.zeros((len(sequences), longest), bool)
    for i, (rows, _, _) in enumerate(sequences):
        x[i, :len(rows)], mask[i, :len(rows)] = rows, True
    labels = np.array([label for _, label, _ in sequences], float)
    pairs = mask[:, 1:].sum(axis=1)
    # Every document counts alike, whatever its number of lines, and so do the two labels together.
    importance = 1 / np.array([lines for _, _, lines in sequences], float)
    share = (importance * labels * mask.sum(axis=1)).sum() / (importance * mask.sum(axis=1)).sum()
    if 0 < share < 1:
        importance *= np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    first, second = np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, STEPS + 1):
        emission = x @ weights
        forward, backward = _sums(emission, transitions, mask)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        by_line = (labels[:, None] - good) * mask * importance[:, None]
        gradient = np.einsum("sl,slf->f", by_line, x)
        seen, expected = np.zeros((2, 2)), np.zeros((2, 2))
        if longest > 1:
            before, after = forward[:, :-1], backward[:, 1:] + emission[:, 1:]
            joint = np.stack([transitions[a, b] + a * before + b * after for a in (0, 1) for b in (0, 1)])
            joint = np.exp(joint - joint.max(axis=0))
            joint = joint / joint.sum(axis=0) * mask[:, 1:] * importance[:, None]
            expected = joint.sum(axis=(1, 2)).reshape(2, 2)
            seen[1, 1], seen[0, 0] = (labels * pairs * importance).sum(), ((1 - labels) * pairs * importance).sum()
        change = np.concatenate([gradient, (seen - expected).ravel()]) / len(sequences)
        change -= SHRINKAGE * np.concatenate([weights, transitions.ravel()])
        first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change ** 2
        move = STEP_SIZE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, transitions = weights + move[:width], transitions + move[width:].reshape(2, 2)
    return Model(weights, transitions)


def score(text: bytes, model: Model) -> float:
    """Length-weighted share of good lines, from 0 to 1."""
    features, lengths = document_features(text)
    emission = (features @ model.weights)[None, :]
    good = good_shares(emission, model.transitions, np.ones(emission.shape, bool))[0]
    return float(np.clip(good @ lengths / lengths.sum(), 0, 1))


def training_part(features: np.ndarray) -> np.ndarray:
    """The lines of a document that the model learns from: all of them, or stretches spread over a long one."""
    begins = np.arange(0, len(features), TRAINING_LINES)
    if len(begins) > TRAINING_STRETCHES:
        begins = begins[np.linspace(0, len(begins) - 1, TRAINING_STRETCHES).astype(int)]
    return np.concatenate([features[i:i + TRAINING_LINES] for i in begins])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on about ``documents`` labelled documents, chosen by a hash of their keys.

    Only line features of the chosen documents come to the driver, a bounded
    number from each. Rows with a null label are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))

    def of_batch(texts: list[bytes]) -> dict[str, object]:
        return {"features": [training_part(document_features(t)[0]).astype(np.float32).tobytes() for t in texts]}

    rows = docs.select(key, text).join(chosen, key).select(F.struct(key, "label").alias("id"), text)
    found = map_texts(rows, "id", text, "features binary", of_batch).select("id.*", "features").toPandas()
    sequences = []
    for features, known_label in found.sort_values([key, "label"])[["features", "label"]].itertuples(index=False):
        lines = np.frombuffer(features, np.float32).reshape(-1, 3 * LINE_FEATURES)
        sequences += [(lines[i:i + TRAINING_LINES], int(known_label), len(lines)) for i in range(0, len(lines), TRAINING_LINES)]
    return fit(sequences)


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every document. Null and empty texts are scored as one empty line."""
    return map_texts(docs, key, text, "score double", lambda texts: {"score": [score(t, model) for t in texts]})


def held_out(key: str = "doc_id"):
    """A fifth of the documents, by a checksum of their keys, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def line_quality_job(spark, folder: str) -> DataFrame:
    """Quality score of every document, from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_documents(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
