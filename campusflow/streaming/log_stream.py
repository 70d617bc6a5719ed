"""Structured Streaming jobs over the activity log as it arrives.

Log lines land as Parquet files. The jobs read them as a file stream (declared
schema) and keep their outputs current:

* ``start_store`` cleans, checks and logs every micro-batch, quarantines what
  fails and merges the rest into both student marts;
* ``start_weekly_average`` keeps per-week sums and counts in state.

No watermark is set: a late line updates its week or pair whenever it arrives.
Progress is checkpointed. A micro-batch is published with its number as one
version of the store, so a restart neither loses nor repeats a line. Beside its
lines, a batch costs the parts of the marts that it changes, which are all of
them as a rule. So a batch takes whatever has arrived, and the jobs catch up on
any log in a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from campusflow.plans import live
from campusflow.plans.loading import kept_logs
from campusflow.session import source_folder
from campusflow.sources.store import Store
from campusflow.sources.tables import USER_LOGS_RAW, read_table, table_path

#: A log that lies there is caught up on in at most so many micro-batches, each a restart point.
CATCH_UP_BATCHES = 4


def log_stream(spark: SparkSession, files: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """The raw log lines arriving in a folder, or in files of a pattern, oldest files first.

    A micro-batch takes all files that have arrived, or at most so many.
    """
    reader = spark.readStream.schema(USER_LOGS_RAW).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(files)


def _started(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_store(lines: DataFrame, departments: DataFrame, store: Store, checkpoint: str,
                names: Sequence[live.LiveMart] = live.MARTS, available_now: bool = True) -> StreamingQuery:
    """Keep the store's log, quarantine and marts current, and the marts' tables for SQL users."""
    def add(batch: DataFrame, number: int) -> None:
        version = live.add_lines(store, batch, departments, names, marks={"batch": str(number)})
        live.publish_marts(store, version, names)

    return _started(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def start_weekly_average(lines: DataFrame, departments: DataFrame, out_dir: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-week sum and count of all events in state, at most 53 rows, all written per batch."""
    weekly = (kept_logs(lines, departments).groupBy("num_week")
              .agg(F.sum("s_all").alias("total"), F.count("s_all").alias("n")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={number}")

    return _started(weekly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def read_weekly_average(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest per-week averages (rounded to 2 places, ties to even)."""
    table = spark.read.schema(T.StructType.fromDDL("num_week int, total bigint, n bigint, batch_id bigint")).parquet(out_dir)
    last = table.agg(F.max("batch_id")).scalar()
    return (table.filter(F.col("batch_id") == last)
            .select("num_week", F.bround(F.col("total") / F.nullif(F.col("n"), F.lit(0)), 2).alias("avg_events")))


# Jobs over the tables under a folder -------------------------------------------

def _log_and_departments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    files = len(read_table(spark, root, "user_logs").inputFiles())
    # As a pattern, the path may be a single file.
    lines = log_stream(spark, table_path(root, "user_logs") + "*", math.ceil(files / CATCH_UP_BATCHES))
    return lines, read_table(spark, root, "departments")


def streamed_store(spark: SparkSession, root: str) -> Store:
    """The store of a table folder after all log lines that lie there have streamed in.

    Called again, it goes on from its checkpoint. The small mart starts from its earlier rows.
    """
    folder = source_folder(spark, "log_stream", [table_path(root, t) for t in ("user_logs", "departments", live.STUDENT.table)])
    store = Store(spark, f"{folder}/store")
    if not store.current().number:
        live.seed_mart(store, live.STUDENT, read_table(spark, root, live.STUDENT.table))
    start_store(*_log_and_departments(spark, root), store, f"{folder}/checkpoint").awaitTermination()
    return store


def streaming_log_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned log after the whole log has streamed in."""
    return live.read_log(streamed_store(spark, root)).select(
        "courseid", "userid", "num_week", "s_all", "s_all_avg", "depart", "namer_level", "loaded_at")


def streaming_weekly_average_job(spark: SparkSession, root: str) -> DataFrame:
    """The average per week after the whole log has streamed in."""
    folder = source_folder(spark, "weekly_average_stream", [table_path(root, t) for t in ("user_logs", "departments")])
    start_weekly_average(*_log_and_departments(spark, root), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return read_weekly_average(spark, f"{folder}/out")


def streaming_student_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The earlier small mart, kept current by the streamed log."""
    return live.read_mart(streamed_store(spark, root), live.STUDENT)


def streaming_performance_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The performance mart, kept current by the streamed log."""
    return live.read_mart(streamed_store(spark, root), live.PERFORMANCE)
