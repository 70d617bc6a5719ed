"""Mart namespace, tables and atomic publication of new table versions.

A mart table is an external Parquet table in Spark's catalog. Every refresh
writes a complete new version into its own folder and then points the table
at it with one catalog update, so readers see either the old or the new
version, never a half-written one; a failed run leaves the old version in
place. No path that is being read is ever overwritten.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_schema(spark: SparkSession, name: str) -> None:
    """Create the namespace ``name`` in the SQL warehouse if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)


def is_view(spark: SparkSession, qualified: str) -> bool:
    return table_exists(spark, qualified) and spark.catalog.getTable(qualified).tableType == "VIEW"


def table_location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").filter("col_name = 'Location'")
    return rows.first()["data_type"]


def _table_root(spark: SparkSession, qualified: str) -> str:
    schema_name, table = qualified.split(".")
    location = spark.sql(f"DESCRIBE DATABASE {schema_name}").filter(
        "info_name = 'Location'").first()["info_value"]
    return f"{location.rstrip('/')}/{table}"


def ensure_table(spark: SparkSession, qualified: str, schema: T.StructType) -> bool:
    """Create an empty external Parquet table if absent; True when it was created.

    An existing table is left as it is (no migration of an older shape).
    """
    if table_exists(spark, qualified):
        return False
    first = f"{_table_root(spark, qualified)}/v-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(first)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) "
              f"USING parquet LOCATION '{first}'")
    return True


def write_version(spark: SparkSession, qualified: str, df: DataFrame) -> str:
    """Write ``df`` as a new, not yet visible version of the table; returns its path."""
    path = f"{_table_root(spark, qualified)}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_version(spark: SparkSession, qualified: str, path: str) -> None:
    """Point the table at a written version with one catalog update."""
    if is_view(spark, qualified):
        spark.sql(f"DROP VIEW {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    spark.catalog.refreshTable(qualified)


def publish_files(spark: SparkSession, qualified: str, folders: Sequence[str], columns: str = "*", condition: str = "true") -> None:
    """Show the Parquet rows of several folders, all under one parent, under a table's name.

    The name becomes a view; a table of that name leaves the catalog, not its files.
    """
    if table_exists(spark, qualified) and not is_view(spark, qualified):
        spark.sql(f"DROP TABLE {qualified}")
    parent = posixpath.commonprefix(folders).rpartition("/")[0]
    inside = ",".join(folder[len(parent) + 1:] for folder in folders)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT {columns} FROM parquet.`{parent}/{{{inside}}}` WHERE {condition}")


def read_current(spark: SparkSession, qualified: str, schema: T.StructType) -> DataFrame:
    """The published version of the table with its declared schema."""
    if is_view(spark, qualified):
        return spark.table(qualified).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(table_location(spark, qualified))


def list_tables(spark: SparkSession, schema_name: str) -> DataFrame:
    """Tables present in the namespace (``SHOW TABLES``): namespace, name, temporary flag."""
    return spark.sql(f"SHOW TABLES IN {schema_name}")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a CSV folder with a header row and no index column."""
    df.write.mode("errorifexists").option("header", True).csv(path)
