"""Declared schemas of the portal tables and readers that apply them.

Tables are never read with an inferred schema: a file whose columns do not
match the declaration fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Weekly activity log as the portal exports it: counters are integers, the
# averages and codes are text (decimal commas, quoted department ids).
USER_LOGS_RAW = _schema(
    ("courseid", _I), ("userid", _I), ("num_week", _I),
    ("s_all", _I), ("s_all_avg", _S),
    ("s_course_viewed", _I), ("s_course_viewed_avg", _S),
    ("s_q_attempt_viewed", _I), ("s_q_attempt_viewed_avg", _S),
    ("s_a_course_module_viewed", _I), ("s_a_course_module_viewed_avg", _S),
    ("s_a_submission_status_viewed", _I), ("s_a_submission_status_viewed_avg", _S),
    ("namer_level", _S), ("name_vatt", _S), ("depart", _S), ("name_osno", _S),
    ("name_formopril", _S), ("leveled", _S), ("num_sem", _I), ("kurs", _I),
    ("date_vatt", _S), ("loaded_at", _TS),
)

DEPARTMENTS = _schema(("id", _L), ("name", _S))
KNOWLEDGE = _schema(("knowledge_id", _L), ("knowledge_name", _S))
COMPETENCIES = _schema(("competency_id", _L), ("competency_name", _S))
POSITIONS = _schema(("position_id", _L), ("position_name", _S))
COMPETENCY_KNOWLEDGE = _schema(("competency_id", _L), ("knowledge_id", _L))
POSITION_COMPETENCY = _schema(("position_id", _L), ("competency_id", _L))
STAFF_KNOWLEDGE = _schema(("employee_id", _L), ("full_name", _S), ("knowledge_id", _L))
STAFF_POSITIONS = _schema(("employee_id", _L), ("position_id", _L), ("since", T.DateType()))

STUDENT_MART = _schema(
    ("student_id", _I), ("course_id", _I), ("department_id", _I), ("semester", _I),
    ("course_year", _I), ("final_grade", _I), ("last_update", _TS),
)

PERFORMANCE_MART = _schema(
    ("student_id", _I), ("course_id", _I), ("department_id", _I),
    ("department_name", _S), ("education_level", _S), ("education_base", _S),
    ("semester", _I), ("course_year", _I), ("final_grade", _I), ("total_events", _I),
    ("avg_weekly_events", T.DecimalType(10, 2)), ("total_course_views", _I),
    ("total_quiz_views", _I), ("total_module_views", _I), ("total_submissions", _I),
    ("peak_activity_week", _I), ("consistency_score", T.DecimalType(5, 2)),
    ("activity_category", _S), ("last_update", _TS),
)

# Weekly figures per department.
DEPARTMENT_WEEK_MART = _schema(
    ("department_id", _L), ("num_week", _L), ("students", _L), ("events", _L),
    ("submissions", _L), ("last_update", _TS),
)

# The CSV export of the log lacks the arrival time, which the portal adds.
USER_LOGS_EXPORT = T.StructType(USER_LOGS_RAW.fields[:-1])

SCHEMAS: dict[str, T.StructType] = {
    "user_logs": USER_LOGS_RAW,
    "user_logs_export": USER_LOGS_EXPORT,
    "departments": DEPARTMENTS,
    "knowledge": KNOWLEDGE,
    "competencies": COMPETENCIES,
    "positions": POSITIONS,
    "competency_knowledge": COMPETENCY_KNOWLEDGE,
    "position_competency": POSITION_COMPETENCY,
    "staff_knowledge": STAFF_KNOWLEDGE,
    "staff_positions": STAFF_POSITIONS,
    "analytics_student": STUDENT_MART,
    "analytics_student_performance": PERFORMANCE_MART,
    "analytics_department_week": DEPARTMENT_WEEK_MART,
}

ONTOLOGY_TABLES = ("knowledge", "competencies", "positions", "competency_knowledge",
                   "position_competency", "staff_knowledge")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of table ``name`` with its declared schema.

    An unquoted empty field is NULL and a quoted empty field ``""`` is the
    empty string, as a relational bulk loader reads them. Rows that do not fit
    the schema, and headers with other names, fail the read. Texts may hold line
    breaks, so a file can't be split: a large export should come in many files.
    """
    return (spark.read.schema(SCHEMAS[name])
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", None)
            .option("emptyValue", "")
            .csv(path))


def read_jdbc_table(spark: SparkSession, table: str, host: str, port: int, database: str,
                    user: str, password: str | None = None, *,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    driver: str = "org.postgresql.Driver", fetch_size: int = 10_000) -> DataFrame:
    """Read a relational-database table in parallel.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range
    queries at once, one per task, instead of pulling the table through one
    connection.
    """
    reader = (spark.read.format("jdbc")
              .option("url", f"jdbc:postgresql://{host}:{port}/{database}")
              .option("dbtable", table)
              .option("user", user)
              .option("driver", driver)
              .option("fetchsize", fetch_size))
    if password is not None:
        reader = reader.option("password", password)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_portal_table(spark: SparkSession, table: str, *, root: str | None = None,
                      jdbc: dict | None = None) -> DataFrame:
    """Read a portal or mart table from the database (``jdbc`` options) or a Parquet folder.

    ``jdbc`` holds the :func:`read_jdbc_table` keyword arguments (host, port,
    database, user, password, partition column and bounds); without it the
    table is read from ``root`` with its declared schema.
    """
    if jdbc is not None:
        return read_jdbc_table(spark, table, **jdbc)
    if root is None:
        raise ValueError("give either jdbc options or a root folder")
    return read_table(spark, root, table)
