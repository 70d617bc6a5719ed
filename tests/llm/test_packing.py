"""Packing: best fit against a search over all bins, rules of every bin, and the round trip of words."""

import random

from campusflow.llm.near_duplicates import near_duplicate_groups
from campusflow.llm.packing import best_fit, pack_texts, packing_job, place_documents
from text_rows import ODD, documents


def plain_best_fit(sizes, sources, clusters, room, per_source):
    """The same rule, looking at every bin for every item; returns what each bin holds."""
    bins = [[[], 0] for size in sizes for _ in range(size // room)]
    open_ = []
    for item in sorted(range(len(sizes)), key=lambda i: (-(sizes[i] % room), i)):
        size = sizes[item] % room
        if size:
            fit = [b for b in open_ if b[1] >= size and sum(sources[i] == sources[item] for i in b[0]) < per_source
                   and all(clusters[i] != clusters[item] for i in b[0])]
            best = min(fit, key=lambda b: b[1]) if fit else [[], room]
            if not fit:
                open_.append(best)
            best[0].append(item)
            best[1] -= size
    return len(bins) + len(open_), sorted(b[1] for b in open_)


def test_best_fit_matches_a_search_over_all_bins():
    for seed in range(30):
        draw = random.Random(seed)
        n, room = draw.randint(0, 120), draw.choice([10, 50, 100])
        sizes = [draw.randint(0, room * (2 if draw.random() < 0.1 else 1)) for _ in range(n)]
        # Without conflicts, equally tight bins are alike, so the packing's shape is the same whichever is taken.
        pieces = best_fit(sizes, ["a"] * n, list(range(n)), room, n + 1)
        left = {}
        for p in pieces:
            left[p.bin] = left.get(p.bin, room) - p.words
        bins, rooms = plain_best_fit(sizes, ["a"] * n, list(range(n)), room, n + 1)
        assert len(left) == bins and sorted(v for v in left.values() if v) == [r for r in rooms if r]


def test_every_step_takes_the_tightest_bin_without_a_conflict():
    """Replays the packing: no other open bin that could take the item had less room."""
    for seed in range(40):
        draw = random.Random(seed)
        n, room, per_source = 150, 40, draw.randint(1, 3)
        sizes = [draw.randint(0, 50) for _ in range(n)]
        sources, clusters = draw.choices("aaab", k=n), [draw.choice([0, 1, i + 2]) for i in range(n)]
        open_ = {}
        for piece in best_fit(sizes, sources, clusters, room, per_source):
            if piece.words == room:
                continue  # a full bin of a long item
            fits = {b: left for b, (left, held) in open_.items() if left >= piece.words and clusters[piece.item] not in [clusters[i] for i in held]
                    and sum(sources[i] == sources[piece.item] for i in held) < per_source}
            left, held = open_.get(piece.bin, (room, []))
            assert left == min(fits.values(), default=room) and (piece.bin in fits or not fits)
            open_[piece.bin] = left - piece.words, [*held, piece.item]


def test_bins_keep_the_rules():
    draw = random.Random(8)
    sizes = [draw.randint(0, 90) for _ in range(2_000)]
    sources = [draw.choice(["hot", "hot", "a", "b", None]) for _ in sizes]
    clusters = [draw.choice([0, 0, i]) for i, _ in enumerate(sizes)]
    held = {}
    for p in best_fit(sizes, sources, clusters, 64, 3):
        held.setdefault(p.bin, []).append(p)
    packed = {}
    for pieces in held.values():
        assert sum(p.words for p in pieces) <= 64
        assert all(sum(sources[p.item] == s for p in pieces) <= 3 for s in {sources[p.item] for p in pieces})
        assert len({clusters[p.item] for p in pieces}) == len(pieces)
        for p in pieces:
            packed[p.item] = packed.get(p.item, 0) + p.words
    assert packed == {i: s for i, s in enumerate(sizes) if s}


def test_places_and_texts_cover_every_word_once(spark, tmp_path):
    rows = ODD + [(100 + i, f"text {i} " * (i % 50), "b") for i in range(200)]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    words = {}
    for i, t, _ in rows:
        words[i] = words.get(i, 0) + len((t or "").encode().split())
    placed = {}
    for r in place_documents(docs, room=500).collect():
        assert (r.bin_id is None) == (r.words == 0)
        placed[r.doc_id] = placed.get(r.doc_id, 0) + r.words
    assert placed == words
    packed = pack_texts(docs, room=500).collect()
    assert sorted(w for r in packed for w in r.text.encode().split()) == sorted(w for _, t, _ in rows for w in (t or "").encode().split())
    assert all(r.n_words == len(r.text.encode().split()) <= 500 for r in packed)


def test_near_copies_are_kept_apart(spark, tmp_path):
    words = [f"word{i}" for i in range(600)]
    rows = [(i, " ".join([*words[:i * 40], "changed", *words[i * 40 + 1:]]), f"s{i}") for i in range(12)]
    rows.append((20, "one key on two rows", "a"))
    rows.append(rows[-1])
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    group = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.read.parquet(str(tmp_path / "documents.parquet"))).collect()}
    assert len(set(group.values())) < len(group)
    placed = [(r.bin_id, group[r.doc_id]) for r in packing_job(spark, str(tmp_path)).collect()]
    assert len(placed) == len(rows) == len(set(placed))


def test_cut_copies_are_kept_apart(spark, tmp_path):
    rows = [(1, "one two three four", "a"), (1, "one two", "b"), (2, "one two", "c"), (3, "five", "d")]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    packed = [sorted(r["keys"]) for r in pack_texts(spark.read.parquet(str(tmp_path / "docs"))).collect()]
    assert len(packed) == 3 and sorted(k for keys in packed for k in keys) == [1, 1, 2, 3]


def test_empty_table(spark):
    assert place_documents(documents(spark, [])).count() == pack_texts(documents(spark, [])).count() == 0
