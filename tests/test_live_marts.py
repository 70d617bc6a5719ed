"""The store of log and marts: deliveries, released lines and rebuilds against marts worked out in plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.plans import live
from campusflow.plans.loading import kept_logs, load_user_logs, load_user_logs_job, quarantined_logs
from campusflow.sources.store import Store
from campusflow.sources.tables import DEPARTMENTS, USER_LOGS_RAW, read_table
from helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from log_lines import kept_lines, performance_mart, raw_line, student_mart
from plans import bytes_spilled, plans_run

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def flat(rows: dict) -> list[tuple]:
    return [(*pair, *row) for pair, row in rows.items()]


def names_of(root: str) -> dict:
    return dict(rows_of_sql(duck(root), "SELECT id, name FROM departments"))


@FOLDERS
def test_increment_gives_what_new_lines_change(spark, folder):
    root = data_dir(folder)
    lines, names = kept_lines(root), names_of(root)
    middle = sorted(x["loaded_at"] for x in lines)[len(lines) * 3 // 4]
    for since in (live.SINCE.replace(tzinfo=None), middle):
        old = performance_mart([x for x in lines if x["loaded_at"] < since], names)
        new = performance_mart(lines, names)
        want = [(*k, "updated" if k in old else "inserted", *row) for k, row in new.items() if row != old.get(k)]
        want += [(*k, "removed", *[None] * 16) for k in old if k not in new]
        found = live.performance_mart_increment_job(spark, root, since.replace(tzinfo=dt.timezone.utc))
        assert_same_rows(rows_of_spark(found), want, tol=1e-9)
        assert any(r[2] == "updated" for r in want) or since != middle


def test_many_deliveries_give_the_same_as_one(spark, tmp_path):
    root = data_dir("odd")
    raw, departments = read_table(spark, root, "user_logs"), read_table(spark, root, "departments")
    lines = kept_lines(root)
    store = Store(spark, str(tmp_path))
    for i in range(3):
        part = raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i)
        version = live.add_lines(store, part, departments, marks={"delivery": str(i)})
        assert live.add_lines(store, part, departments, marks={"delivery": str(i)}) == version  # repeated after a stop
    assert_same_rows(rows_of_spark(live.read_mart(store, live.PERFORMANCE).drop("last_update")), flat(performance_mart(lines, names_of(root))), tol=1e-9)
    assert_same_rows(rows_of_spark(live.read_mart(store, live.STUDENT).drop("last_update")), flat(student_mart(lines)))
    assert_same_rows(rows_of_spark(live.read_log(store)), rows_of_spark(kept_logs(raw, departments)))
    assert_same_rows(rows_of_spark(live.read_quarantine(store)), rows_of_spark(quarantined_logs(raw, departments)))
    nothing = live.add_lines(store, raw.limit(0))
    assert live.changed_rows(store, live.PERFORMANCE, version, nothing).count() == 0


@pytest.mark.parametrize("job", [
    load_user_logs_job,
    live.release_quarantine_job,
    live.performance_mart_increment_job,
])
def test_loaded_lines_are_written_as_they_come(spark, job):
    """No task sorts its lines by load status, which would take memory for all of them."""
    loads = [plan for plan in plans_run(spark, lambda: job(spark, data_dir("odd"))) if "CollectMetrics" in plan]
    assert loads and not any("Sort" in plan for plan in loads)


def test_rejected_lines_among_others_are_written_as_they_come(spark, tmp_path):
    """A task that meets both kinds of lines doesn't start to sort the rest of them."""
    # Made-up lines; every second one names a department that is no number.
    lines = [raw_line(courseid=1, userid=i, num_week=1, depart=("1", "none")[i % 2]) for i in range(1000)]
    raw = spark.createDataFrame(lines, USER_LOGS_RAW).coalesce(1)
    reports = []
    load = lambda: reports.append(load_user_logs(raw, spark.createDataFrame([(1, "d1")], DEPARTMENTS), str(tmp_path / "load")))
    assert bytes_spilled(spark, load) == 0
    assert (reports[0].kept, reports[0].quarantined) == (500, 500)


def test_released_lines_enter_once(spark, tmp_path):
    root = data_dir("odd")
    raw, departments = read_table(spark, root, "user_logs"), read_table(spark, root, "departments")
    known = {r.id for r in departments.collect()}
    missing = sorted({int(t) for (d,) in rows_of_sql(duck(root), "SELECT DISTINCT depart FROM user_logs")
                      if d and (t := d.replace('"', "").strip(" ")).isdigit() and int(t) not in known})
    longer = departments.unionByName(spark.createDataFrame([(i, f"d{i}") for i in missing], DEPARTMENTS))
    everything = rows_of_spark(kept_logs(raw, longer))
    released = rows_of_spark(live.release_quarantine_job(spark, root))
    assert_same_rows(rows_of_spark(kept_logs(raw, departments)) + released, everything)
    assert released

    store = Store(spark, str(tmp_path))
    live.add_lines(store, raw, departments)
    in_steps = []
    for some in (missing[1::2], missing):  # the second list names the first ones again
        in_steps += rows_of_spark(live.release_quarantine(store, spark.createDataFrame([(i, f"d{i}") for i in some], DEPARTMENTS)))
    assert_same_rows(in_steps, released)
    assert_same_rows(rows_of_spark(live.read_log(store)), everything)
    assert_same_rows(rows_of_spark(live.read_quarantine(store)), rows_of_spark(quarantined_logs(raw, longer)))
    fresh = Store(spark, str(tmp_path / "fresh"))
    live.add_lines(fresh, raw, longer)
    for mart in live.MARTS:
        assert_same_rows(rows_of_spark(live.read_mart(store, mart)), rows_of_spark(live.read_mart(fresh, mart)), tol=1e-9)


@FOLDERS
def test_rebuild_accounts_for_every_removed_row(spark, folder):
    root = data_dir(folder)
    lines = kept_lines(root)
    pairs = {(x["userid"], x["courseid"]) for x in lines}
    new = {"analytics_student": student_mart(lines), "analytics_student_performance": performance_mart(lines, names_of(root))}
    want = [(mart, *row[:-1], row[-1], row[:2] in pairs) for mart, built in new.items()
            for row in rows_of_sql(duck(root), f"SELECT student_id, course_id, final_grade, last_update FROM {mart}") if row[:2] not in built]
    assert_same_rows(rows_of_spark(live.rebuild_student_marts_job(spark, root)), want)


def test_removed_rows_can_be_put_back(spark, tmp_path):
    root = data_dir("odd")
    departments = read_table(spark, root, "departments")
    logs = kept_logs(read_table(spark, root, "user_logs"), departments)
    store = Store(spark, str(tmp_path))
    for mart in live.MARTS:
        live.seed_mart(store, mart, read_table(spark, root, mart.table))
    assert live.rebuild_marts(store, logs.limit(0), departments) == store.current()  # nothing to build from
    live.rebuild_marts(store, logs, departments)
    built = {mart.table: rows_of_spark(live.read_mart(store, mart)) for mart in live.MARTS}
    removed = {mart.table: rows_of_spark(store.read(live.removed_table(mart), mart.schema)) for mart in live.MARTS}
    live.put_back(store)
    for mart in live.MARTS:
        assert removed[mart.table]
        assert_same_rows(rows_of_spark(live.read_mart(store, mart)), built[mart.table] + removed[mart.table], tol=1e-9)
    live.rebuild_marts(store, logs, departments)
    live.rebuild_marts(store, logs, departments)
    assert all(store.read(live.removed_table(mart), mart.schema).isEmpty() for mart in live.MARTS)
