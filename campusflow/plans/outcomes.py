"""Questions about what becomes of students and of their log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.plans import marts
from campusflow.plans.loading import KEPT_LOGS_CTE, kept_logs, kept_logs_job
from campusflow.session import stored
from campusflow.sources.tables import read_table

#: The first week of the autumn term, with which the study year begins.
FIRST_WEEK = 36


def in_calendar_order(week: str = "num_week") -> list[Column]:
    """Autumn weeks before those of the spring after it."""
    return [F.col(week) < FIRST_WEEK, F.col(week)]


def retake_outcomes(logs: DataFrame) -> DataFrame:
    """Every rise of a student's grade in a course from one graded week to the next, however far apart."""
    graded = logs.where(F.col("namer_level").isin(*marts.VALID_GRADE_TEXT)).groupBy("courseid", "userid", "num_week").agg(
        F.max(F.col("namer_level").try_cast("int")).alias("to_grade"))
    in_course = Window.partitionBy("courseid", "userid").orderBy(*in_calendar_order())
    steps = graded.select("courseid", "userid", F.lag("num_week").over(in_course).alias("from_week"), F.col("num_week").alias("to_week"),
                          F.lag("to_grade").over(in_course).alias("from_grade"), "to_grade")
    new_year = (F.col("from_week") >= FIRST_WEEK) & (F.col("to_week") < FIRST_WEEK)
    return steps.where("to_grade > from_grade").withColumn(
        "weeks_between", F.col("to_week") - F.col("from_week") + F.when(new_year, 52).otherwise(0))


def course_overlap(logs: DataFrame, min_shared: int = 1) -> DataFrame:
    """Pairs of courses with common students, and which share of each course's students they are."""
    attends = stored(logs.select("courseid", "userid").distinct(), "course_students")
    sizes = attends.groupBy("courseid").agg(F.count("*").alias("students"))
    other = attends.select(F.col("courseid").alias("course_b"), "userid")
    shared = (attends.withColumnRenamed("courseid", "course_a").join(other, "userid").where("course_a < course_b")
              .groupBy("course_a", "course_b").agg(F.count("*").alias("shared")).where(F.col("shared") >= min_shared))
    for side in ("a", "b"):
        shared = shared.join(sizes.toDF(f"course_{side}", f"students_{side}"), f"course_{side}")
    return shared.select("course_a", "course_b", "shared", "students_a", "students_b",
                         *[(F.col("shared") / F.col(f"students_{side}")).alias(f"share_{side}") for side in ("a", "b")])


def mart_coverage(logs: DataFrame) -> DataFrame:
    """Per department: log lines, students and events by what became of them on the way to the performance mart.

    Lines are summed per pair first, so the mass of them never moves.
    """
    reason = marts.guard_reason()
    fate = (F.when(reason == "null_grade", "no_grade").when(reason.isin("bad_level", "bad_base"), "bad_code").when(reason == "bad_grade", "bad_grade"))
    sums = logs.select("userid", "courseid", "depart", "s_all", fate.alias("fate"), marts.grade_number().alias("grade")).groupBy(
        "userid", "courseid", "depart", "fate").agg(F.count("*").alias("lines"), F.sum("s_all").alias("events"), F.max("grade").alias("grade"))
    final = F.max(F.when(F.col("fate").isNull(), F.col("grade"))).over(Window.partitionBy("userid", "courseid"))
    judged = sums.withColumn("fate", F.coalesce("fate", F.when(final.isin(*marts.VALID_GRADES), "in_mart").otherwise("other_grade")))
    return judged.groupBy(F.col("depart").alias("department_id"), "fate").agg(
        F.sum("lines").alias("log_lines"), F.count_distinct("userid").alias("students"), F.sum("events").alias("events"))


def weekly_students(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """(department_name, num_week, part, students): who was active, as bitmaps of student ids.

    Bitmaps of several weeks, or of later deliveries, can be united, so distinct
    students of any weeks are counted exactly without the log.
    """
    named = logs.join(departments.select(F.col("id").alias("depart"), F.col("name").alias("department_name")), "depart")
    return (named.select("department_name", "num_week", "userid").distinct()
            .groupBy("department_name", "num_week", F.bitmap_bucket_number("userid").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("userid")).alias("students")))


def department_reach(weekly: DataFrame) -> DataFrame:
    """Different students of a week, of its term so far, and of all weeks so far, per department and over all.

    A week adds the students whom the bitmaps so far lack, and these add up.
    """
    everywhere = weekly.groupBy(F.lit(None).cast("string").alias("department_name"), "num_week", "part").agg(
        F.bitmap_or_agg("students").alias("students"))
    spring = F.col("num_week") < FIRST_WEEK
    added = weekly.unionByName(everywhere).withColumn("week", F.bitmap_count("students"))
    for name, span in (("term", [spring]), ("total", [])):
        order = Window.partitionBy("department_name", "part", *span).orderBy(*in_calendar_order())
        added = added.withColumn("so_far", F.bitmap_count(F.bitmap_or_agg("students").over(order)))
        added = added.withColumn(name, F.col("so_far") - F.lag("so_far", 1, 0).over(order))
    sums = added.groupBy("department_name", "num_week").agg(*[F.sum(c).alias(c) for c in ("week", "term", "total")])
    running = lambda name, *more: F.sum(name).over(Window.partitionBy("department_name", *more).orderBy(*in_calendar_order()))
    return sums.select("department_name", "num_week", F.col("week").alias("week_students"),
                       running("term", spring).alias("term_students"), running("total").alias("total_students"))


def retake_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return retake_outcomes(kept_logs_job(spark, root))


def course_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return course_overlap(kept_logs_job(spark, root))


def mart_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return mart_coverage(kept_logs_job(spark, root))


def department_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the weekly bitmaps of students, and count from them alone."""
    departments = read_table(spark, root, "departments")
    logs = kept_logs(read_table(spark, root, "user_logs"), departments)
    return department_reach(stored(weekly_students(logs, departments), "weekly_students"))


# DuckDB SQL for the same questions, which the tests compare with.

RETAKE_OUTCOMES_SQL = KEPT_LOGS_CTE + """
, weeks AS (
  SELECT courseid, userid, num_week, MAX(CAST(namer_level AS INTEGER)) AS grade, num_week + IF(num_week < 36, 52, 0) AS place
  FROM kept WHERE namer_level IN ('2', '3', '4', '5') GROUP BY courseid, userid, num_week
), steps AS (
  SELECT *, LAG(num_week) OVER w AS from_week, LAG(grade) OVER w AS from_grade, place - LAG(place) OVER w AS between_
  FROM weeks WINDOW w AS (PARTITION BY courseid, userid ORDER BY place)
)
SELECT courseid, userid, from_week, num_week AS to_week, from_grade, grade AS to_grade, between_ AS weeks_between
FROM steps WHERE grade > from_grade
"""

COURSE_OVERLAP_SQL = KEPT_LOGS_CTE + """
, attends AS (SELECT DISTINCT courseid, userid FROM kept)
SELECT a.courseid, b.courseid, COUNT(*), ANY_VALUE(x.n), ANY_VALUE(y.n), COUNT(*) / ANY_VALUE(x.n), COUNT(*) / ANY_VALUE(y.n)
FROM attends a JOIN attends b ON a.userid = b.userid AND a.courseid < b.courseid
JOIN (SELECT courseid, COUNT(*) AS n FROM attends GROUP BY courseid) x ON x.courseid = a.courseid
JOIN (SELECT courseid, COUNT(*) AS n FROM attends GROUP BY courseid) y ON y.courseid = b.courseid
GROUP BY a.courseid, b.courseid
"""

MART_COVERAGE_SQL = KEPT_LOGS_CTE + """
, judged AS (
  SELECT *, CASE WHEN namer_level IS NULL THEN 'no_grade'
    WHEN NOT COALESCE(regexp_full_match(leveled, '[0-9]+') AND regexp_full_match(name_osno, '[0-9]+'), false) THEN 'bad_code'
    WHEN NOT regexp_full_match(TRIM(namer_level), '[+-]?[0-9]+') THEN 'bad_grade' END AS fault
  FROM kept
), final AS (
  SELECT userid, courseid, MAX(CAST(TRIM(namer_level) AS INTEGER)) AS grade FROM judged WHERE fault IS NULL GROUP BY userid, courseid
)
SELECT c.depart, COALESCE(fault, IF(f.grade BETWEEN 2 AND 5, 'in_mart', 'other_grade')) AS fate,
  COUNT(*), COUNT(DISTINCT c.userid), SUM(s_all)
FROM judged c LEFT JOIN final f USING (userid, courseid) GROUP BY c.depart, fate
"""

DEPARTMENT_REACH_SQL = KEPT_LOGS_CTE + """
, named AS (
  SELECT DISTINCT name, userid, num_week, num_week < 36 AS spring, num_week + IF(num_week < 36, 52, 0) AS place
  FROM kept JOIN departments ON id = depart
), both_ AS (SELECT * FROM named UNION SELECT NULL, userid, num_week, spring, place FROM named)
SELECT w.name, w.num_week, COUNT(DISTINCT b.userid) FILTER (b.place = w.place), COUNT(DISTINCT b.userid) FILTER (b.spring = w.spring),
  COUNT(DISTINCT b.userid)
FROM (SELECT DISTINCT name, num_week, spring, place FROM both_) w
JOIN both_ b ON b.name IS NOT DISTINCT FROM w.name AND b.place <= w.place GROUP BY w.name, w.num_week
"""
