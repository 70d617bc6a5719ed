"""Filling the store from CSV exports: texts come through exactly, and all tables are published or none."""

import pytest

from campusflow.plans import live
from campusflow.sources.store import Store
from campusflow.sources.tables import DEPARTMENTS, SCHEMAS, USER_LOGS_RAW

COLUMNS = USER_LOGS_RAW.fieldNames()[:-1]


def line(**values) -> str:
    return ",".join(values.get(c, "") for c in COLUMNS)


EXPORTS = {
    "user_logs": "\n".join([
        ",".join(COLUMNS), line(courseid="1", userid="1", num_week="40", depart='"""1"""', leveled='"2\n"', s_all_avg='"3,5"', name_vatt='""'),
        line(courseid="2", userid="1", num_week="40", depart="9"), ""]),
    "departments": 'id,name\n1," Кафедра,\n""А"""\n',
    "knowledge": 'knowledge_id,knowledge_name\n1,"a\nb"\n', "competencies": "competency_id,competency_name\n1,b\n",
    "positions": "position_id,position_name\n1,c\n", "competency_knowledge": "competency_id,knowledge_id\n1,5\n",
    "position_competency": "position_id,competency_id\n1,1\n", "staff_knowledge": "employee_id,full_name,knowledge_id\n1,d,\n",
}


@pytest.fixture
def exports(tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


def test_texts_come_through_exactly(spark, exports):
    store = Store(spark, str(exports / "store"))
    live.load_csv_exports(store, str(exports))
    row, = live.read_log(store).collect()
    assert (row.depart, row.leveled, row.s_all_avg, row.name_vatt, row.name_formopril) == (1, "2\n", 3.5, "", None)
    assert [r.reason for r in live.read_quarantine(store).collect()] == ["unknown_depart"]
    assert store.read("departments", DEPARTMENTS).first().name == ' Кафедра,\n"А"'
    assert store.read("knowledge", SCHEMAS["knowledge"]).first().knowledge_name == "a\nb"
    assert live.load_csv_exports(store, str(exports)).number == 2 and live.read_log(store).count() == 1  # in place of the first load


@pytest.mark.parametrize("name", EXPORTS)
def test_a_bad_line_leaves_no_table_behind(spark, exports, name):
    bad = ",".join(["x"] * (len(SCHEMAS[name]) + 2))
    (exports / f"{name}.csv").write_text(EXPORTS[name] + bad + "\n")
    store = Store(spark, str(exports / "store"))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        live.load_csv_exports(store, str(exports))
    assert store.current().tables == {}


def test_strict_load_refuses_unknown_requirements(spark, exports):
    store = Store(spark, str(exports / "store"))
    with pytest.raises(ValueError, match="unknown knowledge_id"):
        live.load_csv_exports(store, str(exports), strict=True)
    assert store.current().tables == {}
