"""Early warning: how likely a student of the spring term is to fail a course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.plans.loading import kept_logs_job
from campusflow.plans.marts import student_mart

FIRST_AUTUMN_WEEK = 36
#: Weeks of a term, counted from a pair's first one, that a forecast rests on.
FIRST_WEEKS = 6
#: Pairs with the average outcome that are added to every group.
PRIOR_PAIRS = 20
PAIR = ("student_id", "course_id")


def early_activity(logs: DataFrame, first_weeks: int = FIRST_WEEKS) -> DataFrame:
    """(student, course, events, submissions): the weekly activity in a pair's first weeks, in powers of two."""
    weekly = logs.groupBy(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"), "num_week").agg(
        F.coalesce(F.sum("s_all"), F.lit(0)).alias("events"), F.coalesce(F.sum("s_a_submission_status_viewed"), F.lit(0)).alias("submissions"))
    place = F.row_number().over(Window.partitionBy(*PAIR).orderBy("num_week"))
    level = lambda c: F.floor(F.log2(1 + F.greatest(F.avg(c), F.lit(0)))).alias(c)
    return (weekly.withColumn("place", place).filter(F.col("place") <= first_weeks)
            .groupBy(*PAIR).agg(level("events"), level("submissions")))


def grade_forecast(logs: DataFrame, first_weeks: int = FIRST_WEEKS) -> DataFrame:
    """(student_id, course_id, fail_probability) of every pair of the spring term.

    The share of grade 2 among the autumn pairs that were as active in their
    first weeks, drawn towards the share among all of them where such pairs are
    few. NULL when no autumn pair has a grade.
    """
    autumn, spring = logs.filter(F.col("num_week") >= FIRST_AUTUMN_WEEK), logs.filter(F.col("num_week") < FIRST_AUTUMN_WEEK)
    failed = (F.col("final_grade") == 2).cast("double")
    outcomes = early_activity(autumn, first_weeks).join(student_mart(autumn), list(PAIR)).select("events", "submissions", failed.alias("failed"))
    groups = outcomes.groupBy("events", "submissions").agg(F.sum("failed").alias("failed"), F.count("*").alias("pairs"))
    overall = groups.agg((F.sum("failed") / F.sum("pairs")).alias("share"))
    pairs = early_activity(spring, first_weeks).join(groups, ["events", "submissions"], "left").withColumn("share", overall.scalar())
    none = F.lit(0)
    return pairs.select(*PAIR, ((F.coalesce("failed", none) + PRIOR_PAIRS * F.col("share")) / (F.coalesce("pairs", none) + PRIOR_PAIRS))
                        .alias("fail_probability"))


def grade_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_forecast(kept_logs_job(spark, root))
