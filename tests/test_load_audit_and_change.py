"""The per-week load audit and the week-over-week activity change."""

import datetime as dt

import pytest

from campusflow.plans import loading
from campusflow.sources.tables import DEPARTMENTS, USER_LOGS_RAW
from helpers import data_dir


def _line(course, user, week, s_all, depart, avg="1,5"):
    """One raw log line; everything not under test is a fixed made-up value."""
    values = {f.name: None for f in USER_LOGS_RAW.fields}
    values.update(courseid=course, userid=user, num_week=week, s_all=s_all, s_all_avg=avg,
                  depart=depart, loaded_at=dt.datetime(2025, 1, 1))
    return tuple(values[f.name] for f in USER_LOGS_RAW.fields)


def test_load_audit_by_hand(spark):
    departments = spark.createDataFrame([(1, "a"), (2, "b")], DEPARTMENTS)
    raw = spark.createDataFrame([
        _line(10, 1, 40, 5, '"1"'),
        _line(10, 1, 40, 5, '"1"'),          # exact copy
        _line(10, 1, 40, 7, "1"),            # re-delivery of the same key
        _line(11, 1, 40, 3, "x1"),           # department text not a number
        _line(11, 2, 40, 3, "2", "1,2,3"),   # average text not a number
        _line(12, 2, 41, 3, "9"),            # department missing from the list
        _line(12, 3, 41, 3, None),           # no department: kept
    ], USER_LOGS_RAW)
    got = {r["num_week"]: r.asDict() for r in loading.load_audit(raw, departments).collect()}
    assert got[40] == {"num_week": 40, "lines": 5, "kept": 3, "bad_depart": 1,
                       "bad_average": 1, "unknown_depart": 0, "repeated_lines": 2}
    assert got[41] == {"num_week": 41, "lines": 2, "kept": 1, "bad_depart": 0,
                       "bad_average": 0, "unknown_depart": 1, "repeated_lines": 0}


def test_load_audit_adds_up_to_the_load(spark):
    root = data_dir("odd")
    audit = loading.load_audit_job(spark, root).collect()
    assert sum(r["lines"] for r in audit) == loading.read_table(spark, root, "user_logs").count()
    assert sum(r["kept"] for r in audit) == loading.kept_logs_job(spark, root).count()
    for r in audit:
        assert r["lines"] == (r["kept"] + r["bad_depart"] + r["bad_average"]
                              + r["unknown_depart"])


def _brute_force_change(lines):
    """Per pair, walk the weeks in calendar order and difference the totals."""
    totals = {}
    for course, user, week, s_all in lines:
        key = (user, course, week)
        events, count = totals.get(key, (None, 0))
        if s_all is not None:
            events = s_all if events is None else events + s_all
        totals[key] = (events, count + 1)
    out = []
    pairs = {(u, c) for u, c, _ in totals}
    for u, c in pairs:
        weeks = sorted((w for uu, cc, w in totals if (uu, cc) == (u, c)),
                       key=lambda w: (0 if w >= 36 else 1, w))
        prev = None
        for w in weeks:
            events, count = totals[(u, c, w)]
            prev_events = None if prev is None else totals[(u, c, prev)][0]
            change = None if events is None or prev_events is None else events - prev_events
            out.append((u, c, w, events, count, prev, prev_events, change))
            prev = w
    return out
