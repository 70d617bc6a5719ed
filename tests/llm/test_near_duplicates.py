"""SimHash near-duplicates against fingerprints counted bit by bit and links found by comparing all pairs."""

import random

import pytest
import xxhash

from campusflow.llm import fingerprints, near_duplicates
from text_rows import ODD, documents


def plain_fingerprint(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_bit_by_bit():
    for _, text, _ in ODD:
        text = text and text[:20_000]
        assert fingerprints.fingerprint((text or "").encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("distance,limit", [(2, 64), (2, 3), (3, 3), (1, 2), (0, 64)])
def test_groups_match_comparing_all_pairs(spark, distance, limit):
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(25)] + [0, (1 << 64) - 1]
    prints = {}
    for i in range(400):  # chains that drift away from few centres, so that groups are crowded
        value = draw.choice([*centres, *list(prints.values())[-40:]])
        for _ in range(draw.randint(0, 3)):
            value ^= 1 << draw.randrange(64)
        prints[i] = value
    classes = {}
    for i, value in prints.items():
        classes.setdefault(value, i)
    df = spark.createDataFrame([(near_duplicates._signed(v), i) for v, i in classes.items()], "fp bigint, id bigint")
    links = near_duplicates.fingerprint_links(df, distance, limit)
    found = {r.node: r.component for r in near_duplicates.components(links).collect()}
    expected = plain_groups({i: v for v, i in classes.items()}, distance)
    assert {i: found.get(i, i) for i in expected} == expected


def test_documents_and_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    near = base.replace("word200 ", "other ")  # one of 400 words differs
    rows = [*ODD, (30, base, "a"), (31, base.upper(), "b"), (32, near, "a"), (33, base[::-1], "a")]
    docs = documents(spark, rows)
    prints = {i: plain_fingerprint(t if i != 4 else None) for i, t, _ in rows if i != 4}
    expected = plain_groups(prints, 2)
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: found[i].component_id for i in expected} == expected
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, *expected.values()}


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0
