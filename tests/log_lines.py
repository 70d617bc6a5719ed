"""Activity log lines for tests, and marts worked out from them one line at a time in plain Python."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from campusflow.plans.loading import KEPT_LOGS_CTE
from campusflow.sources.tables import USER_LOGS_RAW
from helpers import duck, rows_of_sql

CENT = Decimal("0.01")


def raw_line(**values) -> tuple:
    """One raw log line; whatever isn't given is NULL, but for a fixed made-up arrival."""
    line = {f.name: None for f in USER_LOGS_RAW.fields} | {"loaded_at": dt.datetime(2025, 1, 1)} | values
    return tuple(line[f.name] for f in USER_LOGS_RAW.fields)


def kept_lines(root: str) -> list[dict]:
    """The cleaned log of a table folder."""
    con = duck(root)
    names = [c[0] for c in con.execute(KEPT_LOGS_CTE + "SELECT * FROM kept LIMIT 0").description]
    return [dict(zip(names, row)) for row in rows_of_sql(con, KEPT_LOGS_CTE + "SELECT * FROM kept")]


def by_pair(lines: list[dict]) -> dict[tuple, list[dict]]:
    pairs = defaultdict(list)
    for line in lines:
        if line["namer_level"] is not None:
            pairs[line["userid"], line["courseid"]].append(line)
    return pairs


def largest(lines: list[dict], column: str):
    return max((x[column] for x in lines if x[column] is not None), default=None)


def student_row(lines: list[dict]) -> tuple | None:
    """(department, semester, year, grade) of a pair's graded lines, or None if it isn't in the mart."""
    grade = largest(lines, "namer_level")
    if grade not in ("2", "3", "4", "5"):
        return None
    return largest(lines, "depart"), largest(lines, "num_sem"), largest(lines, "kurs"), int(grade)


def student_mart(lines: list[dict]) -> dict[tuple, tuple]:
    rows = {pair: student_row(own) for pair, own in by_pair(lines).items()}
    return {pair: row for pair, row in rows.items() if row}


def performance_mart(lines: list[dict], names: dict[int, str]) -> dict[tuple, tuple]:
    """Rows of the performance mart by pair, without the time of the last update."""
    rows = {}
    for pair, own in by_pair(lines).items():
        own = [x for x in own if re.fullmatch("[0-9]+", x["leveled"] or "") and re.fullmatch("[0-9]+", x["name_osno"] or "")
               and re.fullmatch("[+-]?[0-9]+", x["namer_level"].strip(" "))]
        if not own or (grade := max(int(x["namer_level"]) for x in own)) not in (2, 3, 4, 5):
            continue
        events = [x["s_all"] for x in own if x["s_all"] is not None]
        sums = [sum(v) if (v := [x[c] for x in own if x[c] is not None]) else None for c in (
            "s_course_viewed", "s_q_attempt_viewed", "s_a_course_module_viewed", "s_a_submission_status_viewed")]
        peak = min(own, key=lambda x: (x["s_all"] is not None, -(x["s_all"] or 0), x["num_week"]))["num_week"]
        spread = statistics.stdev(events) / statistics.mean(events) if len(events) > 1 and sum(events) else 0.0
        steady = Decimal(repr(1 - min(1.0, spread))).quantize(CENT, ROUND_HALF_UP)
        total = sum(events) if events else None
        level, base = (max(int(x[c]) for x in own) for c in ("leveled", "name_osno"))
        depart = largest(own, "depart")
        rows[pair] = (
            depart, names.get(depart),
            {1: "бакалавриат", 2: "магистратура", 3: "специалитет", 4: "аспирантура"}.get(level, "не указано"),
            {1: "бюджет", 2: "контракт"}.get(base, "не указано"),
            largest(own, "num_sem"), largest(own, "kurs"), grade, total,
            float((Decimal(total) / len(events)).quantize(CENT, ROUND_HALF_UP)) if events else None, *sums, peak, float(steady),
            "высокая" if total is None or total >= 300 else "средняя" if total >= 100 else "низкая")
    return rows
