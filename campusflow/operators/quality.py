"""Data-quality checks: key uniqueness, NOT NULL, references and domains.

Each check returns a DataFrame of findings (empty when the rule holds), so a
job can write the report, count it, or fail on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.joins import unknown_ends


def key_text(keys: Sequence[str]) -> Column:
    """Key columns as text joined by ',' with NULL parts written 'NULL'."""
    return F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def dq_duplicates(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values occurring more than once (NULL parts count as values)."""
    return (df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
                    "occurrences"))


def dq_nulls(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """NULL count per checked column, zero counts included, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                        for c in columns])
    return (counts.select(F.explode(entries).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.null_rows"))


def dq_orphans(fact: DataFrame, fk: Column, dim: DataFrame, pk: str,
               fk_name: str = "fk") -> DataFrame:
    """Non-NULL reference values missing from ``dim.pk``, with their row counts."""
    missing = unknown_ends(fact.select(fk.alias(fk_name)), dim, fk_name, pk)
    return missing.groupBy(fk_name).agg(F.count("*").alias("log_rows"))


def dq_domain(df: DataFrame, column: str, allowed: Sequence, keys: Sequence[str],
              table_name: str) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``allowed`` (NULL passes)."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .select(F.lit(table_name).alias("table_name"), *keys, column))


def require_empty(findings: DataFrame, what: str) -> None:
    """Raise when a check found anything; show a few findings."""
    sample = findings.limit(5).collect()
    if sample:
        raise ValueError(f"{what} failed, e.g. {[r.asDict() for r in sample]}")
