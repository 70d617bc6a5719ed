"""The shared work folder of a session, and stages written to it."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` as the cluster names it. Only a session
    that runs on one machine may leave it unset; a folder under the SQL
    warehouse is then used and recorded as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_campusflow_work"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def source_folder(spark: SparkSession, purpose: str, sources: Sequence[str], replaced_anew: bool = True) -> str:
    """The folder under the work root that a job finds again whenever it runs over the same sources.

    A source is the same as long as its path and its oldest file stay, so it may
    grow; whoever replaces its files starts anew, unless ``replaced_anew`` is off.
    """
    known = [(path, replaced_anew and tuple(spark.read.format("binaryFile").load(path).select("modificationTime", "path")
                                            .orderBy("modificationTime", "path").head(1))) for path in sources]
    return f"{work_root(spark)}/{purpose}/source-{hashlib.sha256(repr(known).encode()).hexdigest()[:12]}"


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def open_files(spark: SparkSession, most: int) -> AbstractContextManager[None]:
    """Let a task that writes to several folders keep up to so many files open.

    Otherwise it first sorts all its rows by folder in memory. Spark begins to
    sort as soon as its own limit is reached, so that lies one higher.
    """
    return _settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": most + 1})


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Deal files and shuffled rows to many small tasks, for jobs that take a whole log.

    No core then idles long beside the last tasks, and a task needs little
    memory. Generated methods stay below 8,000 bytes, as Java only interprets
    longer ones.
    """
    return _settings(spark, {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                             "spark.sql.codegen.hugeMethodLimit": 8000})


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs more than the step that was running.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
