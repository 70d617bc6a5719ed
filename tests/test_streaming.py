"""Streaming jobs: the same tables as in one batch, after a stop and restart, late and repeated lines included."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from campusflow.plans import live, loading
from campusflow.plans.loading import kept_logs, quarantined_logs
from campusflow.sources.store import Store
from campusflow.sources.tables import read_table
from campusflow.streaming import log_stream as ls
from helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from log_lines import by_pair, kept_lines, performance_mart, student_row


def restarted(spark, root: str, start, folder: str) -> None:
    """Run a job over the first half of the log, then again from its checkpoint after the rest has landed."""
    raw = read_table(spark, root, "user_logs")
    middle = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for half in (F.col("loaded_at") <= middle, F.col("loaded_at") > middle):
        raw.filter(half).repartitionByRange(3, "loaded_at").write.mode("append").parquet(f"{folder}/inbox")
        start(ls.log_stream(spark, f"{folder}/inbox", 2), read_table(spark, root, "departments")).awaitTermination()


def last_changes(lines: list[dict]) -> dict[tuple, tuple]:
    """Rows of the small mart with the moment of their last change, replaying the lines in order of arrival."""
    rows = {}
    for pair, own in by_pair(lines).items():
        row = changed = None
        for at in sorted({x["loaded_at"] for x in own}):
            now = student_row([x for x in own if x["loaded_at"] <= at])
            if now != row:
                row, changed = now, at
        if row:
            rows[pair] = (*row, changed)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_after_a_restart(spark, folder, tmp_path):
    root, lines = data_dir(folder), kept_lines(data_dir(folder))
    raw, departments = read_table(spark, root, "user_logs"), read_table(spark, root, "departments")
    want = last_changes(lines)
    old = rows_of_sql(duck(root), "SELECT * FROM analytics_student")
    store = Store(spark, str(tmp_path / "store"))
    live.seed_mart(store, live.STUDENT, read_table(spark, root, "analytics_student"))
    restarted(spark, root, lambda lines, known: ls.start_store(lines, known, store, str(tmp_path / "state")), str(tmp_path))
    student = [(*k, *v) for k, v in want.items()] + [r for r in old if r[:2] not in want]
    assert_same_rows(rows_of_spark(live.read_mart(store, live.STUDENT)), student)
    assert_same_rows(rows_of_spark(spark.table("dmr.analytics_student")), student)
    names = dict(rows_of_sql(duck(root), "SELECT id, name FROM departments"))
    performance = [(*k, *v) for k, v in performance_mart(lines, names).items()]
    assert_same_rows(rows_of_spark(live.read_mart(store, live.PERFORMANCE).drop("last_update")), performance, tol=1e-9)
    assert_same_rows(rows_of_spark(live.read_log(store)), rows_of_spark(kept_logs(raw, departments)))
    assert_same_rows(rows_of_spark(live.read_quarantine(store)), rows_of_spark(quarantined_logs(raw, departments)))


def test_a_batch_that_was_published_before_a_stop_counts_once(spark, tmp_path, monkeypatch):
    raw, departments = (read_table(spark, data_dir("odd"), t) for t in ("user_logs", "departments"))
    raw.coalesce(1).write.parquet(f"{tmp_path}/inbox")
    store = Store(spark, f"{tmp_path}/store")

    def run() -> None:
        ls.start_store(ls.log_stream(spark, f"{tmp_path}/inbox"), departments, store, f"{tmp_path}/state", []).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped here"):
        patch.setattr(live, "publish_marts", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped here")))
        run()
    published = store.current()
    run()
    assert published.number == 1 and store.current() == published
    assert live.read_log(store).count() == kept_logs(raw, departments).count()


@pytest.fixture
def many_files(spark, tmp_path):
    """Tables whose log lies in 40 files."""
    root = str(tmp_path / "tables")
    os.makedirs(root)
    for name in ("departments", "analytics_student"):
        shutil.copy(f"{data_dir('odd')}/{name}.parquet", root)
    read_table(spark, data_dir("odd"), "user_logs").repartition(40).write.parquet(f"{root}/user_logs.parquet")
    return root


def test_jobs_go_on_where_they_stopped(spark, tmp_path):
    """The log's folder gets a file between two calls of the same job; a replaced log starts anew."""
    root = str(tmp_path / "tables")
    os.makedirs(f"{root}/user_logs.parquet")
    for name in ("departments", "analytics_student"):
        shutil.copy(f"{data_dir('odd')}/{name}.parquet", root)
    raw = read_table(spark, data_dir("odd"), "user_logs")
    store = None
    for number in range(2):
        raw.where(F.col("userid") % 2 == number).coalesce(1).write.mode("append").parquet(f"{root}/user_logs.parquet")
        found = ls.streaming_log_load_job(spark, root)
        now = ls.streamed_store(spark, root)
        assert store in (None, now)
        store = now
    want = rows_of_spark(loading.kept_logs_job(spark, data_dir("odd")).select(*found.columns))
    assert_same_rows(rows_of_spark(found), want)
