"""Properties of the seeded HR generators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.functions.draws import uniform_int
from campusflow.operators.numbering import start_offsets
from campusflow.plans import generate as gen
from campusflow.sources.tables import read_table
from helpers import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def names(spark):
    root = data_dir("sf0.001")
    return read_table(spark, root, "departments"), read_table(spark, root, "positions")


def test_departments_unique_and_disjoint_from_positions(spark, names):
    deps = gen.gen_departments(*names, n=10, seed=7).collect()
    poss = gen.gen_positions(*names, n=20, seed=7).collect()
    assert [r.department_id for r in deps] == list(range(1, 11))
    lowered = [r.name.lower() for r in deps]
    assert len(set(lowered)) == 10 and all(r.name.endswith(" отдел") for r in deps)
    words = {r.name[: -len(" отдел")].lower() for r in deps}
    assert not words & {r.name.lower() for r in poss}
    assert all(r.location for r in deps)
    assert len({r.name for r in poss}) == 20
    assert all(30000 <= r.min_salary <= 60000 for r in poss)
    assert all(20000 <= r.max_salary - r.min_salary <= 80000 for r in poss)


def test_repeatable_and_partition_independent(spark, names):
    a = rows_of_spark(gen.gen_hr(spark, *names, seed=3).employees)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        data = gen.gen_hr(spark, *names, seed=3)
        b = rows_of_spark(data.employees.repartition(5))
        h1 = sorted(rows_of_spark(data.salary_history))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    h2 = sorted(rows_of_spark(gen.gen_hr(spark, *names, seed=3).salary_history))
    assert sorted(a) == sorted(b)
    assert h1 == h2
    assert sorted(a) != sorted(rows_of_spark(gen.gen_hr(spark, *names, seed=4).employees))


def test_employee_fields(spark, names):
    as_of = dt.date(2025, 9, 1)
    emps = gen.gen_hr(spark, *names, sizes=(10, 20, 2000), seed=42, as_of=as_of).employees
    rows = emps.collect()
    assert [r.employee_id for r in rows] == list(range(1, 2001))
    for r in rows:
        assert all(v is not None for v in r)
        age = as_of.year - r.birth_date.year - ((as_of.month, as_of.day)
                                                < (r.birth_date.month, r.birth_date.day))
        assert 18 <= age <= 70
        assert r.birth_date + dt.timedelta(days=18 * 365) <= r.hire_date <= as_of
        assert r.gender in ("М", "Ж") and "\n" not in r.address
        assert r.status in ("active", "terminated")
        assert 1 <= r.department_id <= 10 and 1 <= r.position_id <= 20
        assert 40000 <= r.salary <= 150000
    terminated = sum(r.status == "terminated" for r in rows) / len(rows)
    assert 0.07 < terminated < 0.13


def test_salary_history(spark, names):
    data = gen.gen_hr(spark, *names, sizes=(10, 20, 3000), seed=42)
    hist = data.salary_history
    rows = hist.orderBy("history_id").collect()
    assert [r.history_id for r in rows] == list(range(1, len(rows) + 1))
    emps = {r.employee_id: r for r in data.employees.collect()}
    per = {}
    for r in rows:
        per.setdefault(r.employee_id, []).append(r)
    assert set(per) == set(emps)
    for eid, items in per.items():
        e = emps[eid]
        assert items[0].change_date == e.hire_date
        assert items[-1].new_salary == e.salary
        dates = [i.change_date for i in items]
        pays = [i.new_salary for i in items]
        assert dates == sorted(dates) and pays == sorted(pays)
        assert all(e.hire_date <= d <= dt.date(2025, 9, 1) for d in dates)
        assert all(30000 <= p <= e.salary for p in pays)
        assert 1 <= len(items) <= 5
    assert 2.45 < len(rows) / len(emps) < 2.75


def test_hr_dataset_writes_csv(spark, names, scratch_dir):
    out = f"{scratch_dir}/hr"
    counts = {r.table_name: r.rows for r in
              gen.gen_hr_dataset(spark, *names, out, sizes=(5, 6, 50)).collect()}
    assert counts["departments"] == 5 and counts["positions"] == 6 and counts["employees"] == 50
    hist = spark.read.option("header", True).csv(f"{out}/salary_history")
    assert hist.columns == ["history_id", "employee_id", "change_date", "new_salary"]
    assert counts["salary_history"] == hist.count()
    emps = spark.read.option("header", True).csv(f"{out}/employees")
    assert emps.filter(F.col("address").contains("\n")).count() == 0


def test_too_few_names_raise(spark, names):
    with pytest.raises(ValueError, match="unique names"):
        gen.gen_positions(*names, n=99)


def test_wide_ranges_are_drawn_from_end_to_end(spark):
    drawn = [r[0] for r in spark.range(400).select(uniform_int(1, "wide", [F.col("id")], 1, 1 << 40)).collect()]
    assert min(drawn) < 1 << 36 and max(drawn) > 15 << 36 and max(drawn) <= 1 << 40


def test_numbering_goes_on_across_blocks(spark):
    counts = [(k, k % 3) for k in range(40)]
    rows = start_offsets(spark.createDataFrame(counts, "k bigint, n bigint"), "k", "n", block=7).collect()
    assert {r.k: r["__start"] for r in rows} == {k: sum(n for _, n in counts[:k]) for k, _ in counts}


def test_numbered_keys_are_dealt_to_several_tasks(spark):
    """The many rows that they own are made there."""
    numbered = start_offsets(spark.range(1000).withColumn("n", F.lit(3)), "id", "n")
    assert len({r.task for r in numbered.withColumn("task", F.spark_partition_id()).collect()}) > 1
