"""SimHash fingerprints of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from campusflow.llm.staging import map_texts

#: Words in a shingle, and the seed of its XXH64 hash.
SHINGLE_WORDS = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one UTF-8 text.

    A-Z is lower-cased, words are what ASCII white space separates, and every
    occurrence of a shingle counts. A bit is set if more than half of the
    shingle hashes have it. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED)
         for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())),
        np.uint64, len(words) - last)
    # Little-endian bytes with little-endian bits: column i counts bit i.
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fp): the fingerprint of every text as a signed 64-bit number."""
    def of_batch(texts: list[bytes]) -> dict[str, object]:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return {"fp": values.view(np.int64)}

    return map_texts(docs, key, text, "fp bigint", of_batch)
