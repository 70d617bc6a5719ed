"""Data-quality reports over the portal tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.functions.cleaning import INTEGER_TEXT, department_text
from campusflow.operators.quality import dq_domain, dq_duplicates, dq_nulls, dq_orphans
from campusflow.sources.tables import read_table

MART_KEYS = ("student_id", "course_id")


def dq_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values in both marts (student, course) and the department list (id)."""
    return (dq_duplicates(read_table(spark, root, "analytics_student"), MART_KEYS,
                          "analytics_student")
            .unionByName(dq_duplicates(read_table(spark, root, "analytics_student_performance"),
                                       MART_KEYS, "analytics_student_performance"))
            .unionByName(dq_duplicates(read_table(spark, root, "departments"), ["id"],
                                       "departments")))


def dq_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in the columns declared NOT NULL."""
    return (dq_nulls(read_table(spark, root, "departments"), ["id", "name"], "departments")
            .unionByName(dq_nulls(read_table(spark, root, "analytics_student"), MART_KEYS,
                                  "analytics_student"))
            .unionByName(dq_nulls(read_table(spark, root, "analytics_student_performance"),
                                  MART_KEYS, "analytics_student_performance")))


def log_department_orphans(logs_raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Whole-number department ids of the log that the department list lacks."""
    text = department_text("depart")
    whole = logs_raw.filter(text.rlike(INTEGER_TEXT))
    return dq_orphans(whole, text.try_cast("int"), departments, "id", fk_name="depart")


def dq_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return log_department_orphans(read_table(spark, root, "user_logs"),
                                  read_table(spark, root, "departments"))


def dq_domain_job(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows whose final grade lies outside 2..5 (NULL passes)."""
    return (dq_domain(read_table(spark, root, "analytics_student"), "final_grade",
                      [2, 3, 4, 5], MART_KEYS, "analytics_student")
            .unionByName(dq_domain(read_table(spark, root, "analytics_student_performance"),
                                   "final_grade", [2, 3, 4, 5], MART_KEYS,
                                   "analytics_student_performance")))


# The same in DuckDB SQL, for tests ----------------------------------------------

DQ_DUPLICATES_SQL = """
SELECT 'analytics_student' AS table_name,
       COALESCE(CAST(student_id AS VARCHAR), 'NULL') || ',' || COALESCE(CAST(course_id AS VARCHAR), 'NULL') AS key_value,
       COUNT(*) AS occurrences
FROM analytics_student GROUP BY student_id, course_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'analytics_student_performance',
       COALESCE(CAST(student_id AS VARCHAR), 'NULL') || ',' || COALESCE(CAST(course_id AS VARCHAR), 'NULL'),
       COUNT(*)
FROM analytics_student_performance GROUP BY student_id, course_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'departments', COALESCE(CAST(id AS VARCHAR), 'NULL'), COUNT(*)
FROM departments GROUP BY id HAVING COUNT(*) > 1
"""

DQ_NULLS_SQL = """
SELECT 'departments' AS table_name, 'id' AS column_name, COUNT(*) - COUNT(id) AS null_rows FROM departments
UNION ALL SELECT 'departments', 'name', COUNT(*) - COUNT(name) FROM departments
UNION ALL SELECT 'analytics_student', 'student_id', COUNT(*) - COUNT(student_id) FROM analytics_student
UNION ALL SELECT 'analytics_student', 'course_id', COUNT(*) - COUNT(course_id) FROM analytics_student
UNION ALL SELECT 'analytics_student_performance', 'student_id', COUNT(*) - COUNT(student_id) FROM analytics_student_performance
UNION ALL SELECT 'analytics_student_performance', 'course_id', COUNT(*) - COUNT(course_id) FROM analytics_student_performance
"""

DQ_ORPHANS_SQL = """
WITH refs AS (
  SELECT TRIM(REPLACE(depart, '"', '')) AS t FROM user_logs
), whole AS (
  SELECT TRY_CAST(t AS INTEGER) AS depart FROM refs WHERE regexp_full_match(t, '[+-]?[0-9]+')
)
SELECT depart, COUNT(*) AS log_rows FROM whole
WHERE depart IS NOT NULL AND depart NOT IN (SELECT id FROM departments)
GROUP BY depart
"""

DQ_DOMAIN_SQL = """
SELECT 'analytics_student' AS table_name, student_id, course_id, final_grade
FROM analytics_student WHERE final_grade NOT IN (2, 3, 4, 5)
UNION ALL
SELECT 'analytics_student_performance', student_id, course_id, final_grade
FROM analytics_student_performance WHERE final_grade NOT IN (2, 3, 4, 5)
"""
