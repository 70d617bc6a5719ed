"""Merged deliveries, versions of the small mart and the grade forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.plans import forecast, live, loading
from campusflow.sources.store import Store
from campusflow.sources.tables import USER_LOGS_RAW, read_table
from helpers import data_dir, rows_of_spark
from log_lines import kept_lines, raw_line
from plans import plans_run

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_newest_line_of_each_week_stays(spark, folder):
    ranked = lambda line: [(v is not None, v) if v is not None else (False, 0) for k, v in line.items() if k != "loaded_at"]
    best = {}
    for line in kept_lines(data_dir(folder)):
        key = line["courseid"], line["userid"], line["num_week"]
        if key not in best or (line["loaded_at"], ranked(line)) > (best[key]["loaded_at"], ranked(best[key])):
            best[key] = line
    exact = [c for c in next(iter(best.values())) if not c.endswith("_avg")]
    found = rows_of_spark(live.merge_log_deliveries_job(spark, data_dir(folder)).select(*exact))
    assert sorted(found, key=str) == sorted((tuple(line[c] for c in exact) for line in best.values()), key=str)


def test_deliveries_merge_in_any_order(spark, tmp_path):
    logs = loading.kept_logs_job(spark, data_dir("odd"))
    parts = [logs.filter(F.pmod(F.xxhash64(*logs.columns), F.lit(3)) == i) for i in range(3)]
    for name, order in (("one", (0, 1, 2)), ("two", (2, 0, 1, 0))):
        for i in order:
            merged = live.merge_log_delivery(Store(spark, f"{tmp_path}/{name}"), parts[i])
        assert sorted(rows_of_spark(merged), key=str) == sorted(rows_of_spark(loading.newest_lines(logs)), key=str)


def test_a_merge_moves_the_lines_between_tasks_once(spark, tmp_path):
    logs, store = loading.kept_logs_job(spark, data_dir("odd")), Store(spark, str(tmp_path))
    for _ in range(2):  # the second merge meets stored lines
        merges = [plan for plan in plans_run(spark, lambda: live.merge_log_delivery(store, logs)) if "SortAggregate" in plan]
        assert [plan.count("Exchange") for plan in merges] == [1]


def test_job_merges_into_what_earlier_runs_stored(spark, tmp_path):
    """The folder first holds one half of the log, then only the other."""
    raw = read_table(spark, data_dir("odd"), "user_logs")
    read_table(spark, data_dir("odd"), "departments").write.parquet(f"{tmp_path}/departments.parquet")
    for half in range(2):
        raw.where(F.col("userid") % 2 == half).write.mode("overwrite").parquet(f"{tmp_path}/user_logs.parquet")
        merged = live.merge_log_deliveries_job(spark, str(tmp_path))
    assert merged.count() == loading.newest_lines(loading.kept_logs_job(spark, data_dir("odd"))).count()


def test_forecast_beats_the_average_and_ignores_spring_grades(spark):
    """Made-up students: half of the idle ones fail, and few of the busy ones."""
    lines = []
    for user in range(1_200):
        busy, fails = user % 2, user % 4 == 0 or user % 40 == 1
        for week in (*range(40, 44), *range(6, 10)):
            lines.append(raw_line(courseid=1, userid=user, num_week=week, s_all=100 if busy else 3, namer_level="2" if fails else "4", loaded_at=dt.datetime(2025, 1, 1)))
    departments = spark.createDataFrame([(1, "a")], "id bigint, name string")
    logs = loading.kept_logs(spark.createDataFrame(lines, USER_LOGS_RAW), departments)
    found = {r.student_id: r.fail_probability for r in forecast.grade_forecast(logs).collect()}
    assert len(found) == 1_200
    outcome = {u: float(u % 4 == 0 or u % 40 == 1) for u in found}
    share = sum(outcome.values()) / len(outcome)
    error = lambda guess: sum((guess(u) - o) ** 2 for u, o in outcome.items())
    assert error(found.get) < 0.85 * error(lambda u: share)
    spring = F.when(F.col("num_week") < 36, "5").otherwise(F.col("namer_level"))
    assert {r.student_id: r.fail_probability for r in forecast.grade_forecast(logs.withColumn("namer_level", spring)).collect()} == found
    ungraded = logs.withColumn("namer_level", F.lit(None).cast("string"))
    assert {r.fail_probability for r in forecast.grade_forecast(ungraded).collect()} == {None}
