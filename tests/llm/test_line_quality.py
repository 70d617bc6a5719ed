"""The line model: marginals against a sum over all labellings, and accuracy on unseen documents."""

import itertools
import random
import zlib

import numpy as np

from campusflow.llm import line_quality as lq
from text_rows import documents


def test_marginals_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    emission, transitions = rng.normal(size=5), rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(5)
    for labels in itertools.product((0, 1), repeat=5):
        weight = np.exp(emission @ labels + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    padded = np.concatenate([emission, [9.0, 9.0]])[None, :]  # what stands behind the last line doesn't count
    mask = np.array([[True] * 5 + [False] * 2])
    assert np.allclose(lq.good_shares(padded, transitions, mask)[0, :5], good / total)


def made_up(draw: random.Random, good: bool) -> str:
    words = ["stone", "river", "bread", "winter", "garden", "letter", "window", "paper"]
    lines = [" ".join(draw.choices(words, k=draw.randint(5, 12))).capitalize() + "." for _ in range(draw.randint(1, 6))]
    return "\n".join(lines if good else [line.upper().replace(" ", " $$ ") + " !!!" for line in lines])


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(5)
    truth = {i: draw.random() < 0.6 for i in range(300)}
    docs = documents(spark, [*((i, made_up(draw, good), "a") for i, good in truth.items()), (900, None, "a"), (901, "", "a"), (902, "\n \n", "a")])
    labels = spark.createDataFrame([(i, int(g)) for i, g in truth.items() if i % 5] + [(900, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in lq.score_documents(docs, lq.train(docs, labels)).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.5) == good for i, good in truth.items() if i % 5 == 0]
    assert sum(unseen) >= 0.95 * len(unseen)
    assert scores[900] == scores[901] == scores[902]


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = documents(spark)
    assert {r.score for r in lq.score_documents(docs, lq.train(docs, none)).collect()} == {0.5}
    assert lq.score_documents(documents(spark, []), lq.fit([])).count() == 0


def test_long_texts_give_a_bounded_part_spread_over_them():
    lines = np.arange(1_000_003)[:, None]
    part = lq.training_part(lines)[:, 0]
    assert len(part) <= lq.TRAINING_STRETCHES * lq.TRAINING_LINES and part[0] == 0 and part[-1] == 1_000_002
    assert (lq.training_part(lines[:300]) == lines[:300]).all()


def test_job_learns_nothing_from_held_out_labels(spark, tmp_path):
    """Labels of held-out documents are turned round, which must not change any score."""
    draw = random.Random(8)
    truth = {i: draw.random() < 0.5 for i in range(200)}
    documents(spark, [(i, made_up(draw, good), "a") for i, good in truth.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    outside = {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    found = []
    for turned in (False, True):
        labels = [(i, int(good != (turned and i in outside))) for i, good in truth.items()]
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        found.append(sorted(lq.line_quality_job(spark, str(tmp_path)).collect()))
    assert found[0] == found[1] and {r.doc_id for r in found[0] if r.held_out} == outside
    assert all(r.predicted == (r.score >= 0.3) for r in found[0])
    assert sum(r.predicted == truth[r.doc_id] for r in found[0]) >= 0.95 * len(truth)
