"""The portal's store: the log, its quarantine and both student marts, kept current by new lines alone.

Per (student, course) the store holds the figures of a mart, sums and maxima, to
which later lines are added without reading the log again. A delivery is
cleaned, logged, quarantined and merged into the marts, and all of it is
published as one version, so it counts exactly once even if a run stops and is
repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.cleaning import AVERAGE_COLUMNS
from campusflow.operators.joins import require_known
from campusflow.operators.quality import dq_duplicates, require_empty
from campusflow.plans import marts
from campusflow.plans.loading import (
    CLEAN_LOG_COLUMNS, LOG_KEYS, check_departments, classify_logs, kept_logs, kept_logs_job, load_table, newest_lines, quarantine_columns,
    write_load,
)
from campusflow.session import new_run_folder, small_tasks, source_folder, stored
from campusflow.sources import catalog
from campusflow.sources.store import PART, SLICE, Store, Version, changed_parts
from campusflow.sources.tables import (
    DEPARTMENTS, ONTOLOGY_TABLES, PERFORMANCE_MART, SCHEMAS, STUDENT_MART, USER_LOGS_RAW, read_csv_table, read_table, table_path,
)

LOG_TABLE, QUARANTINE, DEPARTMENT_TABLE = "user_logs", "quarantine", "departments"
PAIR = ("userid", "courseid")


@dataclass(frozen=True)
class LiveMart:
    """A mart by its figures: how lines give them, which of them add up, and how they give rows.

    ``rows`` takes figures and departments, and keeps the named further columns.
    Its result has a grade where the pair belongs to the mart.
    """

    table: str
    schema: T.StructType
    figures: Callable[[DataFrame], DataFrame]
    sums: Sequence[str]
    rows: Callable[..., DataFrame]


STUDENT = LiveMart(marts.STUDENT_MART_TABLE, STUDENT_MART, marts.student_figures, (),
                   lambda figures, departments, *more: marts.student_rows(figures, *more))
PERFORMANCE = LiveMart(
    marts.PERFORMANCE_MART_TABLE, PERFORMANCE_MART, marts.performance_figures, marts.SUMS,
    lambda figures, departments, *more: marts.finish_performance_mart(
        figures, departments, F.col("last_loaded"), only_passing=False, more=more))
MARTS = (STUDENT, PERFORMANCE)


def log_schema(spark: SparkSession) -> T.StructType:
    """Columns of a written load: typed log columns, and of rejected lines the reason and the texts."""
    nothing = classify_logs(spark.createDataFrame([], USER_LOGS_RAW), spark.createDataFrame([], DEPARTMENTS))
    return load_table(nothing).drop("load_status").schema


def pair_schema(spark: SparkSession, mart: LiveMart) -> T.StructType:
    """Columns of a stored mart: the pair, its figures, its row from before the log, and the row that counts."""
    figures = mart.figures(kept_logs(spark.createDataFrame([], USER_LOGS_RAW), spark.createDataFrame([], DEPARTMENTS)))
    values = T.StructType([f for f in figures.schema.fields if f.name not in PAIR])
    return T.StructType([*[T.StructField(k, T.IntegerType()) for k in PAIR], T.StructField("figures", values),
                         T.StructField("earlier", mart.schema), T.StructField("row", mart.schema)])


def read_mart(store: Store, mart: LiveMart, version: Version | None = None) -> DataFrame:
    """The rows of a mart as of a version, by default the newest."""
    held = store.read(mart.table, pair_schema(store.spark, mart), version)
    return held.where(F.col("row").isNotNull()).select("row.*")


def read_log(store: Store, version: Version | None = None) -> DataFrame:
    """The cleaned log."""
    return store.read(LOG_TABLE, log_schema(store.spark), version).select(*CLEAN_LOG_COLUMNS)


def read_quarantine(store: Store, version: Version | None = None) -> DataFrame:
    """The rejected lines with the texts as they arrived, and the reason."""
    rejected = store.read(QUARANTINE, log_schema(store.spark), version)
    return quarantine_columns(rejected.withColumn("load_status", F.lit("quarantine")))


def publish_marts(store: Store, version: Version, names: Sequence[LiveMart] = MARTS) -> None:
    """Let SQL users see the marts of a version under their names in the mart namespace."""
    catalog.ensure_schema(store.spark, marts.MART_SCHEMA_NAME)
    for mart in names:
        if folders := version.tables.get(mart.table):
            catalog.publish_files(store.spark, f"{marts.MART_SCHEMA_NAME}.{mart.table}", sorted(folders.values()), "row.*", "row IS NOT NULL")


def seed_mart(store: Store, mart: LiveMart, rows: DataFrame) -> Version:
    """Start a mart from rows whose log is gone. A pair keeps such a row until its log lines give one."""
    before = store.current()
    seeded = rows.select(
        F.col("student_id").alias("userid"), F.col("course_id").alias("courseid"),
        F.lit(None).cast(pair_schema(store.spark, mart)["figures"].dataType).alias("figures"),
        *[F.struct(*mart.schema.fieldNames()).alias(c) for c in ("earlier", "row")])
    return store.publish(before, {mart.table: store.write_buckets(seeded, before, PAIR)}, replace=[mart.table])


def _merged(held: DataFrame, new: DataFrame, mart: LiveMart) -> DataFrame:
    """Add the figures of new lines to those held; pairs without new lines stay as they are."""
    names = [f.name for f in held.schema["figures"].dataType.fields]
    new = new.select(*PAIR, F.struct(*names).alias("new"))
    both = held.drop("row").join(new, list(PAIR), "full_outer")

    def add(name: str):
        a, b = F.col(f"figures.{name}"), F.col(f"new.{name}")
        total = F.coalesce(a + b, a, b) if name in mart.sums else F.greatest(a, b)
        return total.cast(held.schema["figures"].dataType[name].dataType).alias(name)

    known = F.col("figures").isNotNull() | F.col("new").isNotNull()
    return both.select(*PAIR, F.when(known, F.struct(*map(add, names))).alias("figures"), "earlier")


def _with_rows(pairs: DataFrame, departments: DataFrame, mart: LiveMart) -> DataFrame:
    """Give every pair the row that counts: that of its figures if it passes, else the earlier one."""
    rows = mart.rows(pairs.select(*PAIR, "figures.*", "figures", "earlier"), departments, "figures", "earlier")
    passes = F.coalesce(F.col("final_grade").isin(*marts.VALID_GRADES), F.lit(False))
    return rows.select(F.col("student_id").alias("userid"), F.col("course_id").alias("courseid"), "figures", "earlier",
                       F.when(passes, F.struct(*mart.schema.fieldNames())).otherwise(F.col("earlier")).alias("row"))


def merge_into_mart(store: Store, before: Version, mart: LiveMart, logs: DataFrame, departments: DataFrame) -> dict[int, str]:
    """Write the parts of a mart that cleaned log lines change; nothing is published yet."""
    new = stored(mart.figures(logs), "new_figures")
    touched = store.buckets_of(new, before, PAIR)
    held = store.read(mart.table, pair_schema(store.spark, mart), before, touched)
    return store.write_buckets(_with_rows(_merged(held, new, mart), departments, mart), before, PAIR)


def _add(store: Store, before: Version, raw: DataFrame, departments: DataFrame, names: Sequence[LiveMart],
         marks: Mapping[str, str] | None = None, tables: Mapping[str, Mapping[int, str]] | None = None,
         replace: Sequence[str] = ()) -> Version:
    """Load raw lines and merge them into the marts, with further ``tables`` in the same version."""
    folder = store.new_folder()
    read, quarantined = write_load(load_table(classify_logs(raw, departments)), folder)
    changes = dict(tables or {})
    number = before.number + 1
    if quarantined:
        changes[QUARANTINE] = {number: f"{folder}/load_status=quarantine"}
    if read > quarantined:
        changes[LOG_TABLE] = {number: f"{folder}/load_status=kept"}
        logs = store.spark.read.schema(log_schema(store.spark)).parquet(changes[LOG_TABLE][number])
        changes |= {mart.table: merge_into_mart(store, before, mart, logs, departments) for mart in names}
    return store.publish(before, changes, marks, replace)


def add_lines(store: Store, raw: DataFrame, departments: DataFrame | None = None, names: Sequence[LiveMart] = MARTS,
              marks: Mapping[str, str] | None = None) -> Version:
    """Add a delivery of raw log lines to the log, the quarantine and the marts, all in one version.

    ``departments`` are needed the first time, and afterwards taken from the
    store. A delivery whose marks the store already carries changes nothing, so
    a repeated one can be told by them.
    """
    before = store.current()
    if marks and marks.items() <= before.marks.items():
        return before
    tables = {}
    if departments is not None and DEPARTMENT_TABLE not in before.tables:
        check_departments(departments)
        tables[DEPARTMENT_TABLE] = store.write_part(departments.select("id", "name"), before)
    known = store.read(DEPARTMENT_TABLE, DEPARTMENTS, before) if departments is None else departments
    return _add(store, before, raw, known, names, marks, tables)


def changed_rows(store: Store, mart: LiveMart, before: Version, after: Version) -> DataFrame:
    """(key, change, values) of every mart row that differs between two versions, whenever it was last updated.

    Only the parts that were written in between are read. Rows that are gone
    have no values.
    """
    parts = changed_parts(mart.table, before, after)
    values = [c for c in mart.schema.fieldNames() if c not in (*marts.MART_KEYS, "last_update")]
    side = lambda version, name: store.read(mart.table, pair_schema(store.spark, mart), version, parts).where(
        F.col("row").isNotNull()).select("row.*").select(*marts.MART_KEYS, F.struct(*values).alias(name))
    both = side(after, "new").join(side(before, "old"), list(marts.MART_KEYS), "full_outer")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("updated")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*marts.MART_KEYS, change.alias("change"), "new.*")


# CSV exports and corrected deliveries ----------------------------------------

def load_csv_exports(store: Store, exports: str, strict: bool = False) -> Version:
    """Fill the store from the CSV exports in a folder, one folder or file per table, all tables or none.

    Every file is read with its declared columns, and texts may hold line breaks.
    A line that doesn't fit stops the load before anything is published. The log
    is cleaned and quarantined like any other, the departments and competency
    tables are taken as they are. With ``strict`` a requirement that names an
    unknown id stops the load.
    """
    spark, before = store.spark, store.current()
    read = lambda name, table: read_csv_table(spark, f"{exports}/{name}.csv", table)
    names = (DEPARTMENT_TABLE, *ONTOLOGY_TABLES)
    parts = {name: store.write_part(read(name, name), before) for name in names}
    tables = {name: store.read(name, SCHEMAS[name], Version(tables=parts)) for name in names}
    if strict:
        require_known(tables["competency_knowledge"], tables["knowledge"], "knowledge_id", "knowledge_id")
        require_known(tables["position_competency"], tables["competencies"], "competency_id", "competency_id")
    return _add(store, before, read("user_logs", "user_logs_export"), tables[DEPARTMENT_TABLE], (),
                tables=parts, replace=[*names, LOG_TABLE, QUARANTINE])


def merge_log_delivery(store: Store, delivery: DataFrame) -> DataFrame:
    """Merge cleaned lines into the log that keeps only the newest line of each course, student and week.

    Only the parts with a delivered key are written. The order and number of
    deliveries don't matter, and merging one again changes nothing. Whole lines
    move between tasks once.
    """
    before, lines = store.current(), delivery
    if before.tables.get("newest_lines"):
        delivery = stored(delivery, "log_delivery")
        lines = store.read("newest_lines", delivery.schema, before, store.buckets_of(delivery, before, LOG_KEYS)).unionByName(delivery)
    newest = newest_lines(store.deal(lines, before, LOG_KEYS), (PART, SLICE)).drop(SLICE)
    return store.read("newest_lines", delivery.schema, store.publish(before, {"newest_lines": store.write_dealt(newest)}))


def merge_log_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """The log in the folder merged into what earlier runs stored from there."""
    folder = source_folder(spark, "merged_log", [table_path(root, "user_logs")], replaced_anew=False)
    return merge_log_delivery(Store(spark, folder), kept_logs_job(spark, root))


# Released lines --------------------------------------------------------------

def release_quarantine(store: Store, new_departments: DataFrame, names: Sequence[LiveMart] = MARTS) -> DataFrame:
    """Add departments and let in the lines that waited for them; returns these lines as they enter the log.

    The longer department list, the log, the quarantine and the marts change in
    one version, so no line is released twice or lost. Known ids are not added
    again. Lines with other faults stay in the quarantine.
    """
    before = store.current()
    known = store.read(DEPARTMENT_TABLE, DEPARTMENTS, before)
    added = stored(new_departments.select(F.col("id").cast("bigint").alias("id"), "name").join(known, "id", "left_anti"), "new_departments")
    departments = known.unionByName(added)
    check_departments(departments)
    held = store.read(QUARANTINE, log_schema(store.spark), before)
    raw = held.select(*[F.col(f"rejected.{c}" if c in ("depart", *AVERAGE_COLUMNS) else c).alias(c)
                        for c in USER_LOGS_RAW.fieldNames()])
    after = _add(store, before, raw, departments, names, replace=[QUARANTINE],
                 tables={DEPARTMENT_TABLE: store.write_part(added, before)})
    return store.read(LOG_TABLE, log_schema(store.spark), after, changed_parts(LOG_TABLE, before, after)).select(*CLEAN_LOG_COLUMNS)


# Rebuilding ------------------------------------------------------------------

def removed_table(mart: LiveMart) -> str:
    """The table that holds the rows which a rebuild took out of a mart."""
    return f"removed_{mart.table}"


def rebuild_marts(store: Store, logs: DataFrame, departments: DataFrame, names: Sequence[LiveMart] = MARTS) -> Version:
    """Build the marts from the log alone and publish all of them or none.

    Rows whose pair the log doesn't give go to :func:`removed_table`, whole, from
    where :func:`put_back` restores them. If a mart would be empty, nothing changes.
    """
    before = store.current()
    tables, replace = {}, []
    for mart in names:
        rows = _with_rows(_merged(store.spark.createDataFrame([], pair_schema(store.spark, mart)), mart.figures(logs), mart), departments, mart)
        tables[mart.table] = store.write_buckets(rows, before, PAIR)
        built = read_mart(store, mart, Version(tables=tables))
        if built.isEmpty():
            return before
        require_empty(dq_duplicates(built, marts.MART_KEYS, mart.table), f"key uniqueness of {mart.table}")
        gone = read_mart(store, mart, before).join(built.select(*marts.MART_KEYS), list(marts.MART_KEYS), "left_anti")
        tables[removed_table(mart)] = store.write_part(gone.select(*mart.schema.fieldNames()), before)
        replace += [mart.table, removed_table(mart)]
    return store.publish(before, tables, replace=replace)


def put_back(store: Store, names: Sequence[LiveMart] = MARTS) -> Version:
    """Undo the removals of the last rebuild: the removed rows stand in their marts again, unchanged."""
    before = store.current()
    tables = {}
    for mart in names:
        removed = stored(store.read(removed_table(mart), mart.schema, before).select(
            F.col("student_id").alias("userid"), F.col("course_id").alias("courseid"), F.struct(*mart.schema.fieldNames()).alias("back")), "put_back")
        touched = store.buckets_of(removed, before, PAIR)
        held = store.read(mart.table, pair_schema(store.spark, mart), before, touched)
        both = held.join(removed, list(PAIR), "full_outer")
        tables[mart.table] = store.write_buckets(both.select(
            *PAIR, "figures", F.coalesce("earlier", "back").alias("earlier"), F.coalesce("row", "back").alias("row")), before, PAIR)
    return store.publish(before, tables, replace=[removed_table(mart) for mart in names])


# Jobs over the tables under a folder -----------------------------------------

#: Lines that arrived before this moment are in the mart when the increment starts.
SINCE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def performance_mart_increment_job(spark: SparkSession, root: str, since: dt.datetime = SINCE) -> DataFrame:
    """What the lines since a moment change in the performance mart, merged without reading earlier lines again."""
    raw, departments = read_table(spark, root, "user_logs"), read_table(spark, root, "departments")
    store = Store(spark, new_run_folder(spark, "performance_mart"))
    with small_tasks(spark):
        before = add_lines(store, raw.where(F.col("loaded_at") < F.lit(since)), departments, [PERFORMANCE])
        after = add_lines(store, raw.where(F.col("loaded_at") >= F.lit(since)), names=[PERFORMANCE])
    return changed_rows(store, PERFORMANCE, before, after)


def release_quarantine_job(spark: SparkSession, root: str, new_departments: DataFrame | None = None) -> DataFrame:
    """The lines let in when departments are added, by default every one that the log names and the list lacks."""
    raw, departments = read_table(spark, root, "user_logs"), read_table(spark, root, "departments")
    store = Store(spark, new_run_folder(spark, "release_quarantine"))
    add_lines(store, raw, departments)
    if new_departments is None:
        named = store.read(QUARANTINE, log_schema(spark)).where(F.col("depart").isNotNull())
        new_departments = named.select(F.col("depart").cast("bigint").alias("id")).distinct().withColumn(
            "name", F.concat(F.lit("Подразделение "), F.col("id").cast("string")))
    return release_quarantine(store, new_departments)


def rebuild_student_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both marts from the log; returns the stored rows that this removes."""
    departments = read_table(spark, root, "departments")
    logs = stored(kept_logs(read_table(spark, root, "user_logs"), departments), "kept_logs")
    store = Store(spark, new_run_folder(spark, "rebuild_marts"))
    for mart in MARTS:
        seed_mart(store, mart, read_table(spark, root, mart.table))
    after = rebuild_marts(store, logs, departments)
    removed = [store.read(removed_table(mart), mart.schema, after).select(
        F.lit(mart.table).alias("mart"), *marts.MART_KEYS, "final_grade", "last_update") for mart in MARTS]
    seen = logs.select(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id")).distinct().withColumn("in_log", F.lit(True))
    return removed[0].unionByName(removed[1]).join(seen, list(marts.MART_KEYS), "left").select(
        "mart", *marts.MART_KEYS, "final_grade", "last_update", F.coalesce("in_log", F.lit(False)).alias("in_log"))
