"""Tables from descriptions: ranges, child numbers and references hold, and bad descriptions are refused."""

import datetime as dt
from collections import Counter

import pytest

from campusflow.plans import generate_spec as gs
from helpers import data_dir


def test_tables_follow_their_description(spark, tmp_path):
    tables = gs.generate_tables(spark, gs.COURSE_PLATFORM, scale=0.3, seed=5)
    counts = {r.table_name: r.rows for r in gs.write_tables(spark, gs.COURSE_PLATFORM, tables, str(tmp_path)).collect()}
    read = {name: spark.read.parquet(f"{tmp_path}/{name}").collect() for name in tables}
    assert counts == {name: len(rows) for name, rows in read.items()} and counts["students"] == 150
    for name, table in gs.COURSE_PLATFORM.items():
        if "parent" in table:
            parent = gs.id_column(table["parent"])
            per = Counter(r[parent] for r in read[name])
            low, high = table["children"]
            seen = {per[r[parent]] for r in read[table["parent"]]}
            assert seen == set(range(low, high + 1)) or len(read[table["parent"]]) < 50 and seen <= set(range(low, high + 1))
            assert sorted(r[gs.id_column(name)] for r in read[name]) == list(range(1, len(read[name]) + 1))
    for row in read["enrolments"]:
        assert dt.date(2024, 9, 1) <= row.joined_on <= dt.date(2025, 6, 30)
        assert row.finished_on is None or 7 <= (row.finished_on - row.joined_on).days <= 120
    assert 0.25 < sum(r.finished_on is None for r in read["enrolments"]) / counts["enrolments"] < 0.55
    assert all(r.name == f"{r.last_name} {r.first_name}" for r in read["teachers"])
    assert all(0 <= r.points <= 100 for r in read["submissions"]) and {r.method for r in read["payments"]} == {"карта", "СБП", "счёт"}
    again = gs.generate_tables(spark, gs.COURSE_PLATFORM, scale=0.3, seed=5)["payments"].repartition(3).collect()
    assert sorted(again) == sorted(read["payments"])
    assert gs.gen_from_spec_job(spark, data_dir("sf0.001")).count() == len(tables)


@pytest.mark.parametrize("spec,message", [
    ({"a": {"rows": 1, "columns": {"x": {"reference": "b"}}}}, "a.x refers to b"),
    ({"a": {"parent": "b", "children": [1, 1]}, "b": {"rows": 1, "columns": {"x": {"reference": "a"}}}}, "in a circle: (a -> b -> a|b -> a -> b)"),
    ({"a": {"rows": 1, "columns": {"x": {"colour": 1}}}}, "a.x is described by nothing known"),
    ({"a": {"rows": 1, "columns": {"x": {"word": "no such list"}}}}, "a.x is described by nothing known"),
])
def test_bad_descriptions_are_refused(spark, spec, message):
    with pytest.raises(ValueError, match=message):
        gs.generate_tables(spark, spec)
