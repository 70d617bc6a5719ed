"""A store of tables that are changed in part and published together.

Rows lie in folders that are never changed once written. A version of the store
is one small file that names the folders of every table, part by part. It
appears whole or not at all: a failed run publishes nothing, readers keep the
version that they opened, and a new version shares the folders of all parts
that it left alone. Keyed tables are parted by a hash of their key, so an
update writes only the parts that hold a changed key.

A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts of a keyed table. More parts make small updates cheaper, fewer parts make fuller files.
BUCKETS = 32
PART = "table_part"
#: A part can be worked out by so many tasks at once.
SLICES = 8
SLICE = "part_slice"
VERSION_SCHEMA = "tables map<string, map<int, string>>, marks map<string, string>, buckets int, version bigint"


@dataclass(frozen=True)
class Version:
    """The folders of every table's parts. ``marks`` say what the version contains, such as the last batch."""

    number: int = 0
    tables: Mapping[str, Mapping[int, str]] = field(default_factory=dict)
    marks: Mapping[str, str] = field(default_factory=dict)
    buckets: int = BUCKETS


@dataclass(frozen=True)
class Store:
    """Tables under a folder that all executors share. ``buckets`` counts for a store that is new."""

    spark: SparkSession
    folder: str
    buckets: int = BUCKETS

    def current(self) -> Version:
        """The newest published version; one without tables if there is none yet."""
        try:
            versions = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.folder}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Version(buckets=self.buckets)
        row = versions.where(F.col("version") == versions.agg(F.max("version")).scalar()).first()
        return Version(row.version, row.tables, row.marks, row.buckets) if row else Version(buckets=self.buckets)

    def read(self, table: str, schema: T.StructType, version: Version | None = None,
             parts: Iterable[int] | None = None) -> DataFrame:
        """A table, or some of its parts, as of a version; the newest one by default."""
        held = (version or self.current()).tables.get(table, {})
        folders = [folder for part, folder in sorted(held.items()) if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def bucket(self, version: Version, keys: Sequence[str]) -> Column:
        """The part of a keyed table in which a row stands."""
        return F.pmod(F.xxhash64(*keys), F.lit(version.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, version: Version, keys: Sequence[str]) -> list[int]:
        """The parts that hold any of the rows' keys: at most as many as the table has."""
        return [r[0] for r in rows.select(self.bucket(version, keys)).distinct().collect()]

    def write_buckets(self, rows: DataFrame, version: Version, keys: Sequence[str], spread: Sequence[str] = ()) -> dict[int, str]:
        """Write rows to the parts of their keys; returns the folder of every part that has rows.

        Where many rows can share a key, ``spread`` names columns that deal them to several tasks.
        """
        return self.write_dealt(rows.withColumn(PART, self.bucket(version, keys)).repartition(PART, *spread))

    def deal(self, rows: DataFrame, version: Version, keys: Sequence[str]) -> DataFrame:
        """Move rows to tasks that hold all rows of a key, each of them a few slices of a part.

        Grouped by ``PART``, ``SLICE`` and the keys, they needn't move again before they are written.
        """
        return (rows.withColumns({PART: self.bucket(version, keys), SLICE: F.pmod(F.hash(*keys), F.lit(SLICES))})
                .repartition(PART, SLICE))

    def write_dealt(self, rows: DataFrame) -> dict[int, str]:
        """Write rows that have their ``PART``, from the tasks where they are; returns the folder of every part that has rows."""
        folder = self.new_folder()
        rows.write.partitionBy(PART).parquet(folder)
        filled = self.spark.read.schema(f"{PART} int").parquet(folder).distinct().collect()
        return {r[0]: f"{folder}/{PART}={r[0]}" for r in filled}

    def write_part(self, rows: DataFrame, version: Version) -> dict[int, str]:
        """Write rows as one further part of a table without a key, spread as they are."""
        folder = self.new_folder()
        rows.write.parquet(folder)
        return {version.number + 1: folder}

    def publish(self, before: Version, tables: Mapping[str, Mapping[int, str | None]],
                marks: Mapping[str, str] | None = None, replace: Iterable[str] = ()) -> Version:
        """Publish a version in which the given parts take the place of the old ones, all at once.

        A part without a folder goes. Of the tables in ``replace`` no old part stays.
        """
        merged = {name: dict(parts) for name, parts in before.tables.items() if name not in set(replace)}
        for name, parts in tables.items():
            both = merged.get(name, {}) | dict(parts)
            merged[name] = {part: folder for part, folder in both.items() if folder}
        after = Version(before.number + 1, merged, {**before.marks, **(marks or {})}, before.buckets)
        row = self.spark.createDataFrame([(after.tables, after.marks, after.buckets)], VERSION_SCHEMA.rpartition(",")[0])
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/versions/version={after.number}")
        return after

    def compact(self, table: str, schema: T.StructType) -> Version:
        """Put the parts of a table without a key, such as one for every delivery, into one."""
        before = self.current()
        return self.publish(before, {table: self.write_part(self.read(table, schema, before), before)}, replace=[table])

    def new_folder(self) -> str:
        """A fresh folder for rows of the store."""
        return f"{self.folder}/rows/{uuid.uuid4().hex[:12]}"


def changed_parts(table: str, before: Version, after: Version) -> list[int]:
    """The parts of a table whose rows were written anew between two versions."""
    old, new = before.tables.get(table, {}), after.tables.get(table, {})
    return [part for part in {*old, *new} if old.get(part) != new.get(part)]
