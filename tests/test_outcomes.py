"""Outcomes, overlaps, coverage and reach against SQL over the same lines; teaching against trying every lesson."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.plans import competency, outcomes
from campusflow.plans.loading import kept_logs_job
from helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

CASES = [
    (outcomes.retake_outcomes_job, outcomes.RETAKE_OUTCOMES_SQL), (outcomes.course_overlap_job, outcomes.COURSE_OVERLAP_SQL),
    (outcomes.mart_coverage_job, outcomes.MART_COVERAGE_SQL), (outcomes.department_reach_job, outcomes.DEPARTMENT_REACH_SQL),
]
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    found = rows_of_spark(job(spark, root))
    assert found
    assert_same_rows(found, rows_of_sql(duck(root), sql), tol=1e-12)


def test_students_of_many_bitmaps_and_with_negative_ids(spark):
    """Ids far apart fall into different bitmaps, some of which lack a week."""
    rows = [(1, 40, 5), (1, 40, -70_000), (1, 41, 5), (1, 2, 900_000), (1, 3, -70_000), (2, 3, 5), (1, 3, 5)]
    departments = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    found = outcomes.department_reach(outcomes.weekly_students(spark.createDataFrame(rows, "depart int, num_week int, userid int"), departments))
    assert sorted(rows_of_spark(found), key=str) == sorted([
        ("a", 40, 2, 2, 2), ("a", 41, 1, 2, 2), ("a", 2, 1, 1, 3), ("a", 3, 2, 3, 3), ("b", 3, 1, 1, 1),
        (None, 40, 2, 2, 2), (None, 41, 1, 2, 2), (None, 2, 1, 1, 3), (None, 3, 2, 3, 3)], key=str)


def test_pairs_of_courses_below_the_wanted_number_go(spark):
    logs = kept_logs_job(spark, data_dir("sf0.001"))
    every = outcomes.course_overlap(logs)
    assert outcomes.course_overlap(logs, 3).count() == every.where(F.col("shared") >= 3).count() < every.count()


@FOLDERS
def test_teaching_priorities_match_trying_every_lesson(spark, folder):
    con = duck(data_dir(folder))
    table = lambda name: {tuple(r) for r in rows_of_sql(con, f"SELECT * FROM {name}")}
    names, competencies, positions = dict(table("knowledge")), {c for c, _ in table("competencies")}, {p for p, _ in table("positions")}
    needs = {c: {k for x, k in table("competency_knowledge") if x == c} for c in competencies}
    asks = {p: {c for x, c in table("position_competency") if x == p} for p in positions}
    staff = {}
    for who, _, k in table("staff_knowledge"):
        staff.setdefault(who, set()).update({k} & names.keys())

    def opened(knows: set) -> tuple[set, set]:
        holds = {c for c, required in needs.items() if required <= knows}
        return holds, {p for p, required in asks.items() if required <= holds}

    counts = [Counter(), Counter(), Counter()]
    for knows in staff.values():
        holds, may = opened(knows)
        for k in {k for c in competencies - holds for k in needs[c]} & names.keys() - knows:  # others open nothing
            more_holds, more_may = opened(knows | {k})
            if more_holds != holds:
                counts[0][k] += 1
                counts[1][k] += len(more_holds - holds)
                counts[2][k] += len(more_may - may)
    order = sorted(counts[0], key=lambda k: (-counts[2][k], -counts[1][k], k))
    want = [(k, names[k], *(c[k] for c in counts), i) for i, k in enumerate(order, start=1)]
    assert want and sorted(rows_of_spark(competency.teaching_priorities_job(spark, data_dir(folder)))) == sorted(want)
