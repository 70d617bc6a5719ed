"""Linked tables generated from a description of them.

A description is plain data, such as JSON holds: tables with their row numbers
and columns. Every table gets an id column and then its parent's id, if any::

    {"clients": {"rows": 500, "columns": {"name": {"word": "last_name"}}},
     "accounts": {"parent": "clients", "children": [1, 3], "columns": {
         "opened_on": {"date": ["2020-01-01", "2025-09-01"]}, "branch_id": {"reference": "branches"}}}}

A table has a number of ``rows``, or so many ``children`` for every row of its
``parent``; [0, 1] gives half of the parents one. Columns are described by

* ``int``, ``date``, ``timestamp``: the lowest and highest value, both included;
* ``amount``: the same with two decimal places;
* ``values``, with ``weights`` if they aren't equally likely;
* ``word``: a word from a list of :mod:`campusflow.functions.vocab`;
* ``digits``: a text of so many digits;
* ``reference``: a row of another table;
* ``text``: other columns, named in braces, within a text;
* ``after`` a column: a date or time so many ``days`` later, from lowest to highest.

``missing`` is the share of a column's values that are NULL. All values are
seeded draws by row id, so a table doesn't depend on how it is computed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import vocab
from campusflow.functions.draws import chance, choice, date_between, digits, timestamp_between, uniform_int, weighted
from campusflow.operators.numbering import start_offsets
from campusflow.operators.quality import dq_duplicates, dq_orphans, require_empty
from campusflow.plans.tablesets import DEFAULT_SEED, scale_from_log
from campusflow.session import new_run_folder

WORDS = {"last_name": vocab.LAST_NAMES, "first_name": vocab.FIRST_NAMES, "patronymic": vocab.PATRONYMICS, "city": vocab.CITIES,
         "street": vocab.STREETS, "email_word": vocab.EMAIL_WORDS, "email_domain": vocab.EMAIL_DOMAINS}

#: Teachers and their courses, students, who joins which course, and what they hand in and pay.
COURSE_PLATFORM = {
    "teachers": {"rows": 40, "columns": {
        "last_name": {"word": "last_name"}, "first_name": {"word": "first_name"}, "name": {"text": "{last_name} {first_name}"},
        "hired_on": {"date": ["2010-09-01", "2024-09-01"]}}},
    "courses": {"parent": "teachers", "children": [1, 4], "columns": {
        "level": {"values": ["начальный", "средний", "высокий"], "weights": [5, 3, 2]}, "price": {"amount": [500, 20000]},
        "opened_on": {"date": ["2024-01-01", "2024-12-31"]}}},
    "students": {"rows": 500, "columns": {
        "last_name": {"word": "last_name"}, "city": {"word": "city"}, "phone": {"digits": 10, "missing": 0.1},
        "registered_at": {"timestamp": ["2024-01-01", "2025-06-30"]}}},
    "enrolments": {"parent": "students", "children": [0, 6], "columns": {
        "course_id": {"reference": "courses"}, "joined_on": {"date": ["2024-09-01", "2025-06-30"]},
        "finished_on": {"after": "joined_on", "days": [7, 120], "missing": 0.4}}},
    "submissions": {"parent": "enrolments", "children": [0, 10], "columns": {
        "points": {"int": [0, 100]}, "handed_in_at": {"timestamp": ["2024-09-01", "2025-07-31"]}, "checked_by": {"reference": "teachers"}}},
    "payments": {"parent": "enrolments", "children": [0, 1], "columns": {
        "amount": {"amount": [500, 20000]}, "method": {"values": ["карта", "СБП", "счёт"]}}},
}


def id_column(table: str) -> str:
    """``clients`` has the key ``clients_id``."""
    return f"{table}_id"


def references(spec: Mapping[str, Mapping]) -> list[tuple[str, str, str]]:
    """(table, column, table that it names) of all references, those to parents first."""
    return [(name, id_column(table["parent"]), table["parent"]) for name, table in spec.items() if "parent" in table] + [
        (name, column, how["reference"]) for name, table in spec.items()
        for column, how in table.get("columns", {}).items() if "reference" in how]


def in_order(spec: Mapping[str, Mapping]) -> list[str]:
    """The tables, each after those that it refers to. Unknown tables and circles are refused."""
    needs = {name: set() for name in spec}
    for name, column, other in references(spec):
        if other not in spec:
            raise ValueError(f"{name}.{column} refers to {other}, which isn't described")
        needs[name].add(other)
    try:
        return list(TopologicalSorter(needs).static_order())
    except CycleError as error:
        raise ValueError(f"tables refer to each other in a circle: {' -> '.join(reversed(error.args[1]))}") from None


def _value(name: str, how: Mapping, seed: int, tag: str, ids: list[Column], rows: Mapping[str, int]) -> Column:
    kind = next((k for k in how if k not in ("weights", "days", "missing")), None)
    given = how.get(kind)
    day, time = dt.date.fromisoformat, dt.datetime.fromisoformat
    if kind == "int":
        return uniform_int(seed, tag, ids, *given)
    if kind == "amount":
        return (uniform_int(seed, tag, ids, *[round(100 * v) for v in given]) / 100).cast("decimal(18,2)")
    if kind == "date":
        return date_between(seed, tag, ids, *[F.lit(day(v)) for v in given])
    if kind == "timestamp":
        return timestamp_between(seed, tag, ids, *[F.lit(time(v).replace(tzinfo=dt.timezone.utc)) for v in given])
    if kind == "values":
        return weighted(seed, tag, ids, given, how["weights"]) if "weights" in how else choice(seed, tag, ids, given)
    if kind == "word" and given in WORDS:
        return choice(seed, tag, ids, WORDS[given])
    if kind == "digits":
        return digits(seed, tag, ids, given)
    if kind == "reference":
        return uniform_int(seed, tag, ids, 1, rows[given])
    if kind == "text":
        return F.concat(*[F.col(part[1:-1]).cast("string") if part.startswith("{") else F.lit(part)
                          for part in re.split(r"(\{\w+\})", given) if part])
    if kind == "after":
        return F.col(given) + F.make_dt_interval(days=uniform_int(seed, tag, ids, *how["days"]).cast("int"))
    raise ValueError(f"column {name} is described by nothing known: {dict(how)}")


def generate_tables(spark: SparkSession, spec: Mapping[str, Mapping], scale: float = 1.0, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The described tables by name. ``scale`` multiplies all fixed row numbers."""
    tables: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}
    referred = {other for _, column, other in references(spec)}
    for name in in_order(spec):
        table, key = spec[name], id_column(name)
        if "parent" in table:
            above = id_column(table["parent"])
            number = uniform_int(seed, f"{name}.children", [F.col(above)], *table["children"])
            counted = start_offsets(tables[table["parent"]].select(above, number.alias("__k")), above, "__k").where("__k > 0")
            made = counted.select(above, F.posexplode(F.sequence(F.lit(1), F.col("__k"))), "__start").select(
                (F.col("__start") + F.col("col")).alias(key), above)
            if name in referred:
                rows[name] = counted.agg(F.coalesce(F.sum("__k"), F.lit(0))).first()[0]
        else:
            rows[name] = max(1, round(table["rows"] * scale))
            made = spark.range(1, rows[name] + 1).toDF(key)
        for column, how in table.get("columns", {}).items():
            tag = f"{name}.{column}"
            value = _value(tag, how, seed, tag, [F.col(key)], rows)
            if "after" in how:
                value = value.cast(made.schema[how["after"]].dataType)  # a date stays a date
            if share := how.get("missing", 0):
                value = F.when(~chance(seed, f"{tag}.missing", [F.col(key)], share), value)
            made = made.withColumn(column, value)
        tables[name] = made
    return tables


def write_tables(spark: SparkSession, spec: Mapping[str, Mapping], tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table as Parquet, check keys and references in the files, and return the row numbers."""
    written = {}
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written[name] = spark.read.parquet(f"{out_dir}/{name}")
        require_empty(dq_duplicates(written[name], [id_column(name)], name), f"key of {name}")
    for name, column, other in references(spec):
        require_empty(dq_orphans(written[name], F.col(column), written[other], id_column(other)), f"reference {name}.{column}")
    return reduce(DataFrame.unionByName, [t.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, t in written.items()])


def gen_from_spec_job(spark: SparkSession, root: str, spec: Mapping[str, Mapping] = COURSE_PLATFORM) -> DataFrame:
    """Generate, check and write described tables, by default a course platform as large as the log's."""
    tables = generate_tables(spark, spec, scale_from_log(spark, root))
    return write_tables(spark, spec, tables, new_run_folder(spark, "gen_from_spec"))
