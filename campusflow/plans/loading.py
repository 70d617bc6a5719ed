"""Loading the weekly activity log and the department dimension.

The log arrives as text-coded export lines. Loading strips quotes from the
department id, turns decimal-comma averages into floats, checks the department
reference, and splits the lines into the cleaned log and a quarantine with a
reason per rejected line. Both come from one pass over the input.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.cleaning import (
    AVERAGE_COLUMNS, average_text, department_text, parse_decimal_text, parse_int_text,
    present_but_unparsed,
)
from campusflow.session import new_run_folder, open_files
from campusflow.sources.tables import read_portal_table, read_table

# Column order of the cleaned log: the export's columns with the department id
# moved to the end, as the retyping step leaves it.
CLEAN_LOG_COLUMNS = (
    "courseid", "userid", "num_week", "s_all", "s_all_avg", "s_course_viewed",
    "s_course_viewed_avg", "s_q_attempt_viewed", "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed", "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed", "s_a_submission_status_viewed_avg", "namer_level",
    "name_vatt", "name_osno", "name_formopril", "leveled", "num_sem", "kurs", "date_vatt",
    "loaded_at", "depart",
)

QUARANTINE_COLUMNS = ("courseid", "userid", "num_week", "depart", "s_all_avg", "reason")

BAD_DEPART = "bad_depart"
BAD_AVERAGE = "bad_average"
UNKNOWN_DEPART = "unknown_depart"

LOG = logging.getLogger(__name__)


def classify_logs(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Raw log lines with a ``reason`` column (NULL for lines that pass).

    Reasons, first that applies: ``bad_depart`` (department text not a whole
    number), ``bad_average`` (an average text not a number), ``unknown_depart``
    (a number missing from the department list).

    Each text column is normalised once and parsed once, in two stacked
    projections, and the reason refers only to their results: written as one
    nested expression, the optimizer would inline the normalising steps into
    every branch of the reason and of the filters above it.
    """
    ids = departments.select(F.col("id").alias("__dep_id")).distinct()
    texts = raw.select(
        *raw.columns, department_text("depart").alias("__dep_text"),
        *[average_text(c).alias(f"__t_{c}") for c in AVERAGE_COLUMNS])
    parsed = texts.select(
        *raw.columns, "__dep_text", *[f"__t_{c}" for c in AVERAGE_COLUMNS],
        parse_int_text("__dep_text").alias("__depart_int"),
        *[parse_decimal_text(f"__t_{c}").alias(f"__f_{c}") for c in AVERAGE_COLUMNS])
    joined = parsed.join(ids, F.col("__depart_int") == F.col("__dep_id"),
                         "left")
    bad_avg = None
    for c in AVERAGE_COLUMNS:
        bad = present_but_unparsed(f"__t_{c}", f"__f_{c}")
        bad_avg = bad if bad_avg is None else (bad_avg | bad)
    reason = (F.when(present_but_unparsed("__dep_text", "__depart_int"), F.lit(BAD_DEPART))
              .when(bad_avg, F.lit(BAD_AVERAGE))
              .when(F.col("__depart_int").isNotNull() & F.col("__dep_id").isNull(),
                    F.lit(UNKNOWN_DEPART)))
    return joined.select(*raw.columns, "__depart_int",
                         *[f"__f_{c}" for c in AVERAGE_COLUMNS], reason.alias("reason"))


def cleaned_columns(classified: DataFrame) -> list[Column]:
    """The cleaned log's columns, as far as the classified lines have them."""
    typed = {"depart": "__depart_int"} | {c: f"__f_{c}" for c in AVERAGE_COLUMNS}
    return [F.col(typed.get(c, c)).alias(c) for c in CLEAN_LOG_COLUMNS if c in classified.columns]


def kept_logs(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """The cleaned log: lines that pass, retyped, repeats kept."""
    classified = classify_logs(raw, departments)
    kept = classified.filter(F.col("reason").isNull())
    return kept.select(*cleaned_columns(kept))


def quarantined_logs(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Rejected lines with their raw key columns and the reason."""
    classified = classify_logs(raw, departments)
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def kept_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned log over the tables under ``root``."""
    return kept_logs(read_table(spark, root, "user_logs"), read_table(spark, root, "departments"))


def log_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_logs(read_table(spark, root, "user_logs"),
                            read_table(spark, root, "departments"))


def load_table(classified: DataFrame) -> DataFrame:
    """What a load writes: typed columns, the reason, and of rejected lines the raw texts.

    ``load_status`` parts the cleaned log ('kept') from the quarantine. In the
    cleaned log ``reason`` and ``rejected`` are NULL throughout and take no room.
    """
    kept = F.col("reason").isNull()
    return classified.select(
        *cleaned_columns(classified), "reason",
        F.when(~kept, F.struct("depart", *AVERAGE_COLUMNS)).alias("rejected"),
        F.when(kept, "kept").otherwise("quarantine").alias("load_status"))


def write_load(table: DataFrame, folder: str) -> tuple[int, int]:
    """Write :func:`load_table` rows, parted by load status; returns how many lines were read and quarantined.

    The lines are written as they come, so a task needs no more memory for more lines.
    """
    counts = Observation()
    counted = table.observe(counts, F.count("*").alias("read"), F.count("reason").alias("quarantined"))
    with open_files(table.sparkSession, 2):
        counted.write.mode("errorifexists").partitionBy("load_status").parquet(folder)
    return counts.get["read"], counts.get["quarantined"]


def quarantine_columns(loaded: DataFrame) -> DataFrame:
    """The quarantine of a written load, with the texts as they arrived."""
    return loaded.filter("load_status = 'quarantine'").select(
        "courseid", "userid", "num_week", "rejected.depart", "rejected.s_all_avg", "reason")


@dataclass(frozen=True)
class LoadReport:
    """Counts of a load, its cleaned log and its quarantine."""

    read: int
    kept: int
    quarantined: int
    logs: DataFrame
    quarantine: DataFrame


def load_user_logs(raw: DataFrame, departments: DataFrame, out_path: str) -> LoadReport:
    """Clean, check and write the log in one pass over the input.

    The lines are written typed, partitioned by load status: the cleaned log is
    the folder ``load_status=kept``, the quarantine stands beside it. The counts
    are taken while writing.
    """
    table = load_table(classify_logs(raw, departments))
    read, quarantined = write_load(table, out_path)
    LOG.info("log load: %d lines read, %d kept, %d quarantined", read, read - quarantined, quarantined)
    written = raw.sparkSession.read.schema(table.schema).parquet(out_path)
    logs = written.filter("load_status = 'kept'").drop("reason", "rejected", "load_status")
    return LoadReport(read, read - quarantined, quarantined, logs, quarantine_columns(written))


def load_user_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the log load into a fresh work folder and return the cleaned table."""
    return load_user_logs(read_table(spark, root, "user_logs"), read_table(spark, root, "departments"),
                          new_run_folder(spark, "load_user_logs")).logs


LOG_KEYS = ("courseid", "userid", "num_week")


def newest_lines(logs: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """One whole line per (course, student, week): the latest to arrive, ties to the greater values.

    ``places`` are columns that follow from these keys and say where the lines already lie together.
    """
    keys = (*places, *LOG_KEYS)
    values = [c for c in logs.columns if c not in (*keys, "loaded_at")]
    newest = logs.groupBy(*keys).agg(F.max(F.struct("loaded_at", *values)).alias("line"))
    return newest.select(*[F.col(c if c in keys else f"line.{c}").alias(c) for c in logs.columns])


def check_departments(departments: DataFrame) -> None:
    """Fail when an id is NULL or repeated or a name is NULL."""
    problems = departments.agg(
        F.sum(F.col("id").isNull().cast("int")).alias("null_ids"),
        F.sum(F.col("name").isNull().cast("int")).alias("null_names"),
        (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
    ).first()
    bad = {k: v for k, v in problems.asDict().items() if v}
    if bad:
        raise ValueError(f"department list fails its checks: {bad}")


def load_departments(departments: DataFrame, out_path: str) -> DataFrame:
    """Check the department key and names, then write the dimension."""
    check_departments(departments)
    departments.select("id", "name").write.mode("errorifexists").parquet(out_path)
    return departments.sparkSession.read.parquet(out_path)


def load_departments_job(spark: SparkSession, root: str) -> DataFrame:
    return load_departments(read_table(spark, root, "departments"),
                            new_run_folder(spark, "load_departments") + "/departments")


def repeated_log_rows(raw: DataFrame) -> DataFrame:
    """(course, student, week) keys delivered more than once, with delivery span.

    Two aggregation levels: identical lines collapse first (counting copies),
    then the key level counts lines and distinct line contents.
    """
    key = ["courseid", "userid", "num_week"]
    per_line = raw.groupBy(*raw.columns).agg(F.count("*").alias("__copies"))
    return (per_line.groupBy(*key)
            .agg(F.sum("__copies").alias("rows"),
                 F.count("*").alias("distinct_rows"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"))
            .filter(F.col("rows") > 1))


def repeated_log_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_log_rows(read_table(spark, root, "user_logs"))


def load_audit(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Per week: lines read, kept, rejected per reason, and repeated lines.

    ``repeated_lines`` counts the lines beyond the first for their (course,
    student, week) key, exact copies and re-deliveries alike. Two aggregation
    levels: lines collapse to their key first (map-side partial counts, so a
    key holding a large share of the log is reduced before the shuffle), then
    the per-key counts add up per week.
    """
    reason = F.col("reason")
    per_key = classify_logs(raw, departments).groupBy("courseid", "userid", "num_week").agg(
        F.count("*").alias("__lines"),
        F.count_if(reason.isNull()).alias("__kept"),
        F.count_if(reason == BAD_DEPART).alias("__bad_depart"),
        F.count_if(reason == BAD_AVERAGE).alias("__bad_average"),
        F.count_if(reason == UNKNOWN_DEPART).alias("__unknown_depart"))
    return per_key.groupBy("num_week").agg(
        F.sum("__lines").alias("lines"),
        F.sum("__kept").alias("kept"),
        F.sum("__bad_depart").alias(BAD_DEPART),
        F.sum("__bad_average").alias(BAD_AVERAGE),
        F.sum("__unknown_depart").alias(UNKNOWN_DEPART),
        F.sum(F.col("__lines") - 1).alias("repeated_lines"))


def load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return load_audit(read_table(spark, root, "user_logs"), read_table(spark, root, "departments"))


def week_close(num_week: str = "num_week") -> Column:
    """00:00 UTC of the Tuesday after ISO week ``num_week``.

    Weeks 36 and later belong to the autumn of 2024, earlier weeks to 2025.
    ISO week 1 of 2024 starts on Monday 2024-01-01 and of 2025 on 2024-12-30.
    """
    w = F.col(num_week)
    week1_monday = F.when(w >= 36, F.lit("2024-01-01")).otherwise(F.lit("2024-12-30")).cast("date")
    tuesday_after = F.date_add(week1_monday, (w - 1) * 7 + 8)
    return F.timestamp_seconds(F.unix_date(tuesday_after).cast("bigint") * 86_400)  # UTC in any session


def late_log_rows(raw: DataFrame) -> DataFrame:
    """Per week: lines loaded after the week closed, and the largest delay in days."""
    close = week_close()
    late = raw.select("num_week", "loaded_at", close.alias("__close")).filter(
        F.col("loaded_at") > F.col("__close"))
    delay_days = F.floor((F.col("loaded_at").cast("double") - F.col("__close").cast("double"))
                         / 86400.0).cast("int")
    return late.groupBy("num_week").agg(F.count("*").alias("late_rows"),
                                        F.max(delay_days).alias("max_delay_days"))


def late_log_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_log_rows(read_table(spark, root, "user_logs"))


# DuckDB SQL for the cleaned log: the same rules written as one
# query, used by the tests as an independent formulation.
KEPT_LOGS_SQL = r"""
WITH typed AS (
  SELECT u.*,
    NULLIF(TRIM(REPLACE(depart, '"', '')), '') AS dep_txt,
    NULLIF(TRIM(s_all_avg), '') AS a1, NULLIF(TRIM(s_course_viewed_avg), '') AS a2,
    NULLIF(TRIM(s_q_attempt_viewed_avg), '') AS a3,
    NULLIF(TRIM(s_a_course_module_viewed_avg), '') AS a4,
    NULLIF(TRIM(s_a_submission_status_viewed_avg), '') AS a5
  FROM user_logs u
), checked AS (
  SELECT t.*,
    CASE WHEN regexp_full_match(dep_txt, '[+-]?[0-9]+') THEN TRY_CAST(dep_txt AS INTEGER) END AS dep_id
  FROM typed t
), classified AS (
  SELECT c.*,
    CASE
      WHEN dep_txt IS NOT NULL AND dep_id IS NULL THEN 'bad_depart'
      WHEN (a1 IS NOT NULL AND NOT regexp_full_match(REPLACE(a1, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        OR (a2 IS NOT NULL AND NOT regexp_full_match(REPLACE(a2, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        OR (a3 IS NOT NULL AND NOT regexp_full_match(REPLACE(a3, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        OR (a4 IS NOT NULL AND NOT regexp_full_match(REPLACE(a4, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        OR (a5 IS NOT NULL AND NOT regexp_full_match(REPLACE(a5, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        THEN 'bad_average'
      WHEN dep_id IS NOT NULL AND dep_id NOT IN (SELECT id FROM departments) THEN 'unknown_depart'
    END AS reason
  FROM checked c
)
"""

KEPT_LOGS_SELECT = """
SELECT courseid, userid, num_week, s_all, CAST(REPLACE(a1, ',', '.') AS FLOAT) AS s_all_avg,
  s_course_viewed, CAST(REPLACE(a2, ',', '.') AS FLOAT) AS s_course_viewed_avg,
  s_q_attempt_viewed, CAST(REPLACE(a3, ',', '.') AS FLOAT) AS s_q_attempt_viewed_avg,
  s_a_course_module_viewed, CAST(REPLACE(a4, ',', '.') AS FLOAT) AS s_a_course_module_viewed_avg,
  s_a_submission_status_viewed,
  CAST(REPLACE(a5, ',', '.') AS FLOAT) AS s_a_submission_status_viewed_avg,
  namer_level, name_vatt, name_osno, name_formopril, leveled, num_sem, kurs, date_vatt,
  loaded_at, dep_id AS depart
FROM classified WHERE reason IS NULL
"""

# Every later portal query starts from this view of the kept rows.
KEPT_LOGS_CTE = KEPT_LOGS_SQL.rstrip() + ", kept AS (" + KEPT_LOGS_SELECT + ")\n"

LOAD_USER_LOGS_SQL = KEPT_LOGS_CTE + "SELECT * FROM kept"

LOG_QUARANTINE_SQL = KEPT_LOGS_SQL + """
SELECT courseid, userid, num_week, depart, s_all_avg, reason
FROM classified WHERE reason IS NOT NULL
"""

REPEATED_LOG_ROWS_SQL = """
WITH lines AS (SELECT *, COUNT(*) AS copies FROM user_logs GROUP BY ALL)
SELECT courseid, userid, num_week, SUM(copies) AS rows, COUNT(*) AS distinct_rows,
  MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded
FROM lines GROUP BY courseid, userid, num_week HAVING SUM(copies) > 1
"""

LATE_LOG_ROWS_SQL = """
WITH closes AS (
  SELECT num_week, loaded_at,
    CAST((CASE WHEN num_week >= 36 THEN DATE '2024-01-01' ELSE DATE '2024-12-30' END)
         + INTERVAL 1 DAY * ((num_week - 1) * 7 + 8) AS TIMESTAMPTZ) AS close_at
  FROM user_logs
)
SELECT num_week, COUNT(*) AS late_rows,
  CAST(MAX(FLOOR(EPOCH(loaded_at - close_at) / 86400.0)) AS INTEGER) AS max_delay_days
FROM closes WHERE loaded_at > close_at GROUP BY num_week
"""

LOAD_AUDIT_SQL = KEPT_LOGS_SQL + """
, per_key AS (
  SELECT num_week, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE reason IS NULL) AS k,
    COUNT(*) FILTER (WHERE reason = 'bad_depart') AS bd,
    COUNT(*) FILTER (WHERE reason = 'bad_average') AS ba,
    COUNT(*) FILTER (WHERE reason = 'unknown_depart') AS ud
  FROM classified GROUP BY courseid, userid, num_week
)
SELECT num_week, SUM(n) AS lines, SUM(k) AS kept, SUM(bd) AS bad_depart,
  SUM(ba) AS bad_average, SUM(ud) AS unknown_depart, SUM(n - 1) AS repeated_lines
FROM per_key GROUP BY num_week
"""

LOAD_DEPARTMENTS_SQL = "SELECT id, name FROM departments"


def read_portal_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw activity log as the portal holds it (from the folder when no database is given)."""
    return read_portal_table(spark, "user_logs", root=root)
