"""Portal questions and log loading against SQL or plain Python over the same lines."""
from statistics import mean

import pytest

from campusflow.plans import loading
from campusflow.sources.tables import DEPARTMENTS, USER_LOGS_RAW, read_table
from log_lines import raw_line


FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def test_load_writes_typed_columns_and_counts(spark, tmp_path):
    raw = spark.createDataFrame([
        raw_line(courseid=1, userid=1, num_week=40, depart='"1"', s_all_avg=" 3,5 "), raw_line(courseid=2, userid=1, num_week=40, depart=""),
        raw_line(courseid=3, userid=1, num_week=40, depart="x"), raw_line(courseid=4, userid=1, num_week=40, depart="7")], USER_LOGS_RAW)
    report = loading.load_user_logs(raw, spark.createDataFrame([(1, "a")], DEPARTMENTS), str(tmp_path / "logs"))
    assert (report.read, report.kept, report.quarantined) == (4, 2, 2)
    files = spark.read.parquet(str(tmp_path / "logs" / "load_status=kept"))
    assert dict(files.dtypes)["depart"] == "int" and dict(files.dtypes)["s_all_avg"] == "float"
    assert {(r.courseid, r.depart, r.s_all_avg) for r in files.collect()} == {(1, 1, 3.5), (2, None, None)}
    assert {(r.courseid, r.depart, r.reason) for r in report.quarantine.collect()} == {(3, "x", "bad_depart"), (4, "7", "unknown_depart")}
