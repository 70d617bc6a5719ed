"""The corpus pipeline from made-up documents to packed sequences."""

import random

import corpus_pipeline
from text_rows import ODD, documents


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(3)
    words = [a + b for a in ("ri", "mea", "har", "win", "sta", "vil") for b in ("ver", "dow", "bour", "ter", "tion", "lage", "ding", "mer")]
    sentence = lambda: " ".join(draw.choices(words, k=9)).capitalize() + "."
    prose = {i: "\n".join(" ".join(sentence() for _ in range(3)) for _ in range(6)) for i in range(100, 160)}
    texts = prose | {
        200: prose[100].upper().lower(), 201: "short", 202: "BUY NOW $$$ ### &&& " * 30, 203: "\n".join([prose[101], "Accept all cookies", sentence()]),
        204: "\n".join(sentence() for _ in range(9)) + '\npassword = "hunter2hunter2" was set there, as the keeper of the station said.'}
    rows = [*[r for r in ODD if r[0] != 4], *((i, t, ("a", "b", "c")[i % 3]) for i, t in texts.items())]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    keys = {k for r in packed for k in r["keys"]}
    everything = "\n".join(r.text for r in packed)
    assert keys <= {*prose, 203, 204} and len(keys) > 0.6 * len(prose)
    assert "hunter2" not in everything and "cookies" not in everything and "$$$" not in everything
    assert all(r.n_words == len(r.text.split()) <= 2048 for r in packed)
    assert sum(r.n_words for r in packed) > 0.9 * sum(len(t.split()) for t in prose.values())


def test_pipeline_of_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
