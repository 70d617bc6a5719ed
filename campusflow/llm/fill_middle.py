"""Rearrange texts so that a language model learns to fill in a missing middle.

Two cuts part a text into prefix, middle and suffix; marks are put before the
parts, and the middle moves to the end. Cuts are given in units, characters or
words, while texts stay UTF-8. A Fenwick tree over fixed blocks of a text holds
the number of units and of code points, so a cut is found by descending to its
block and looking only there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
#: Of 100 texts, so many stay as they are, and so many of the others have the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _char_starts(text: np.ndarray) -> np.ndarray:
    return (text & 0xC0) != 0x80


def _word_starts(text: np.ndarray) -> np.ndarray:
    """Where a word follows white space. The byte before the given ones counts as white space."""
    space = _SPACE[text]
    return ~space & np.concatenate(([True], space[:-1]))


class UnitTree:
    """Places in a text by the number of units before them.

    A word takes the white space after it; white space before the first word
    stands before all units.
    """

    def __init__(self, text: bytes, words: bool = False) -> None:
        self.text, self.words = np.frombuffer(text, np.uint8), words
        self.blocks = -(-len(text) // BLOCK_BYTES)
        self.sums = [[0, 0] for _ in range(self.blocks + 1)]
        self.units = 0
        for block in range(1, self.blocks + 1):
            units, chars = self._starts(block - 1)
            counts = self.sums[block]
            counts[0] += int(np.count_nonzero(units))
            counts[1] += int(np.count_nonzero(chars))
            above = block + (block & -block)
            if above <= self.blocks:
                self.sums[above][0] += counts[0]
                self.sums[above][1] += counts[1]
        block = self.blocks
        while block:
            self.units += self.sums[block][0]
            block &= block - 1

    def _starts(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Where units and code points begin in a block."""
        at = block * BLOCK_BYTES
        chars = _char_starts(self.text[at:at + BLOCK_BYTES])
        if not self.words:
            return chars, chars
        before = min(at, 1)
        return _word_starts(self.text[at - before:at + BLOCK_BYTES])[before:], chars

    def find(self, units: int) -> tuple[int, int]:
        """(byte, code points before it) at which ``units`` units have passed."""
        if units <= 0:
            return 0, 0
        block = chars = 0
        left = units
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if block + step <= self.blocks and self.sums[block + step][0] <= left:
                block += step
                left -= self.sums[block][0]
                chars += self.sums[block][1]
        if block == self.blocks:
            return len(self.text), chars
        unit_starts, char_starts = self._starts(block)
        inside = int(np.flatnonzero(unit_starts)[left])
        return block * BLOCK_BYTES + inside, chars + int(np.count_nonzero(char_starts[:inside]))


def rearrange(text: bytes, draws: list[int], words: bool = False, plain_percent: int = PLAIN_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT, marks: tuple[str, str, str] = MARKS) -> tuple:
    """(units, form, code points of prefix and middle, output) of one text, given four random numbers.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. Empty
    texts and those that hold a mark stay plain, so every output can be undone.
    """
    tree = UnitTree(text, words)
    prefix, suffix, middle = (m.encode() for m in marks)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in (prefix, suffix, middle)):
        return tree.units, "plain", None, None, text
    first, last = sorted(draw % (tree.units + 1) for draw in draws[:2])
    (a, chars_a), (b, chars_b) = tree.find(first), tree.find(last)
    parts = [prefix + text[:a], suffix + text[b:], middle + text[a:b]]
    form = "psm"
    if draws[3] % 100 < suffix_first_percent:
        form, parts[:2] = "spm", parts[1::-1]
    return tree.units, form, chars_a, chars_b - chars_a, b"".join(parts)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", words: bool = False, seed: int = SEED,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(key, n_units, form, prefix_chars, middle_chars, output) of every text.

    What happens to a text depends on the seed and its key alone, so a rerun
    gives the same. A null text counts as empty, a null key as an empty one;
    plain texts have no cuts, so their lengths are null.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [rearrange(body or b"", [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)],
                              words, plain_percent, suffix_first_percent, marks)
                    for drawn, body in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            columns = list(zip(*made)) or [()] * 5
            types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                [key, "n_units", "form", "prefix_chars", "middle_chars", "output"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[key].cast("string"), F.lit(""))), 256)
    chosen = docs.select(docs[key].alias(key), drawn.alias("drawn"), docs[text].cast("binary").alias("body"))
    return chosen.mapInArrow(apply, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_units bigint, form string, "
                                    "prefix_chars bigint, middle_chars bigint, output string")


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before :func:`fill_in_middle`, from its output and form."""
    parts = F.split(output, "|".join(map(re.escape, marks)))  # the first part is empty
    prefix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))


def fill_in_middle_job(spark, folder: str) -> DataFrame:
    """Every document cut and rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
