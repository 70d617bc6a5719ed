"""Seeded HR data set: departments, positions, employees and salary history.

Department and position names come from the portal's department list and the
position table; everything else is drawn from seeded hashes of the row ids
(see :mod:`campusflow.functions.draws`), so a table is the same for the same
seed and input however Spark splits the work. Rows are generated from
``spark.range`` in parallel; no row passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions import vocab
from campusflow.functions.draws import (
    choice, date_between, digits, draw, uniform_int, weighted,
)
from campusflow.operators.numbering import start_offsets
from campusflow.operators.quality import dq_duplicates, dq_orphans, require_empty
from campusflow.operators.ranking import text_extreme_by_key
from campusflow.sources.catalog import write_csv
from campusflow.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.date(2025, 9, 1)
DEFAULT_SIZES = (10, 20, 500)
DEPARTMENT_SUFFIX = " отдел"
# Number of salary changes per employee and their chances.
CHANGE_COUNTS = (0, 1, 2, 3, 4)
CHANGE_WEIGHTS = (0.2, 0.3, 0.3, 0.1, 0.1)
# Employees per block when numbering history rows (see gen_salary_history).
HISTORY_BLOCK = 100_000


def _pick_names(names: DataFrame, n: int, seed: int, column: str, id_col: str) -> DataFrame:
    """``n`` names in seeded hash order, numbered 1..n; raises when there are fewer."""
    available = names.count()
    if available < n:
        raise ValueError(f"{n} unique names asked for {id_col}, but the lists give {available}")
    ranked = (names.withColumn("__h", draw(seed, column, F.col("name_key")))
              .orderBy("__h", "name_key").limit(n))
    w = Window.orderBy("__h", "name_key")
    return ranked.select(F.row_number().over(w).cast("bigint").alias(id_col), "word")


def _words(df: DataFrame, column: str) -> DataFrame:
    """(name_key, word): trimmed non-blank names keyed case-blind, smallest spelling kept."""
    trimmed = F.trim(F.col(column))
    named = (df.filter(F.col(column).isNotNull() & (trimmed != ""))
             .select(F.lower(trimmed).alias("name_key"), trimmed.alias("word")))
    return text_extreme_by_key(named, "name_key", "word")


def _department_words(departments: DataFrame) -> DataFrame:
    return _words(departments, "name")


def _position_words(positions: DataFrame) -> DataFrame:
    return _words(positions, "position_name")


def _pools(departments: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Department words and position names with any shared (case-blind) name removed.

    A name present in both lists is used by neither, so a department word can
    never equal a position name whatever the seed picks.
    """
    dep, pos = _department_words(departments), _position_words(positions)
    shared = dep.select("name_key").join(pos.select("name_key"), "name_key")
    return (dep.join(shared, "name_key", "left_anti"), pos.join(shared, "name_key", "left_anti"))


def gen_departments(departments: DataFrame, positions: DataFrame, n: int = DEFAULT_SIZES[0],
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Departments 1..n: unique name (job word + ' отдел') and a city."""
    words, _ = _pools(departments, positions)
    picked = _pick_names(words, n, seed, "department_name", "department_id")
    return picked.select(
        "department_id",
        F.concat(F.col("word"), F.lit(DEPARTMENT_SUFFIX)).alias("name"),
        choice(seed, "department_city", [F.col("department_id")], vocab.CITIES).alias("location"))


def gen_positions(departments: DataFrame, positions: DataFrame, n: int = DEFAULT_SIZES[1],
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Positions 1..n: unique name and a salary range."""
    _, names = _pools(departments, positions)
    picked = _pick_names(names, n, seed, "position_name", "position_id")
    pid = [F.col("position_id")]
    low = uniform_int(seed, "min_salary", pid, 30000, 60000)
    return picked.select(
        "position_id", F.col("word").alias("name"), low.cast("int").alias("min_salary"),
        (low + uniform_int(seed, "salary_span", pid, 20000, 80000)).cast("int")
        .alias("max_salary"))


def gen_employees(spark: SparkSession, n: int, departments_count: int, positions_count: int,
                  seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Employees 1..n with personal data, dates, status, department, position and salary."""
    eid = [F.col("employee_id")]
    as_of_col = F.lit(as_of)
    oldest = F.date_add(F.add_months(as_of_col, -12 * 71), 1)
    youngest = F.add_months(as_of_col, -12 * 18)
    base = spark.range(1, n + 1).withColumnRenamed("id", "employee_id")
    base = base.withColumn("birth_date", date_between(seed, "birth_date", eid, oldest, youngest))
    city = choice(seed, "address_city", eid, vocab.CITIES)
    street = choice(seed, "address_street", eid, vocab.STREETS)
    address = F.concat(F.lit("г. "), city, F.lit("\n"), F.lit("ул. "), street,
                       F.lit(", д. "), uniform_int(seed, "house", eid, 1, 150).cast("string"),
                       F.lit(", кв. "), uniform_int(seed, "flat", eid, 1, 300).cast("string"))
    email = F.concat(choice(seed, "email_word", eid, vocab.EMAIL_WORDS), F.lit("."),
                     F.col("employee_id").cast("string"), F.lit("@"),
                     choice(seed, "email_domain", eid, vocab.EMAIL_DOMAINS))
    phone = F.concat(F.lit("+7 (9"), digits(seed, "phone_a", eid, 2), F.lit(") "),
                     digits(seed, "phone_b", eid, 3), F.lit("-"),
                     digits(seed, "phone_c", eid, 2), F.lit("-"),
                     digits(seed, "phone_d", eid, 2))
    hire_start = F.date_add(F.col("birth_date"), 18 * 365)
    return base.select(
        "employee_id",
        choice(seed, "last_name", eid, vocab.LAST_NAMES).alias("last_name"),
        choice(seed, "first_name", eid, vocab.FIRST_NAMES).alias("first_name"),
        choice(seed, "patronymic", eid, vocab.PATRONYMICS).alias("patronymic"),
        "birth_date",
        choice(seed, "gender", eid, vocab.GENDERS).alias("gender"),
        F.replace(address, F.lit("\n"), F.lit(", ")).alias("address"),
        phone.alias("phone"),
        email.alias("email"),
        date_between(seed, "hire_date", eid, hire_start, as_of_col).alias("hire_date"),
        weighted(seed, "status", eid, ("active", "terminated"), (0.9, 0.1)).alias("status"),
        uniform_int(seed, "department_id", eid, 1, departments_count).alias("department_id"),
        uniform_int(seed, "position_id", eid, 1, positions_count).alias("position_id"),
        uniform_int(seed, "salary", eid, 40000, 150000).cast("int").alias("salary"))


def gen_salary_history(employees: DataFrame, seed: int = DEFAULT_SEED,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Salary history: hire date first, sorted change dates, ascending salaries.

    Each employee draws k changes (chances 0.2/0.3/0.3/0.1/0.1 for 0..4).
    k = 0 gives one row (hire date, current salary); otherwise k+1 rows whose
    last salary is the current one. ``history_id`` numbers all rows 1..total
    by employee then date without gaps; the numbering works block by block of
    employee ids (see :func:`campusflow.operators.numbering.start_offsets`),
    so no step gathers all rows into one task.
    """
    eid = F.col("employee_id")
    k = weighted(seed, "changes", [eid], CHANGE_COUNTS, CHANGE_WEIGHTS).cast("int")
    per = employees.select("employee_id", "hire_date", "salary", k.alias("k"))
    steps = F.sequence(F.lit(1), F.greatest(F.col("k"), F.lit(1)))
    change_dates = F.transform(steps, lambda i: date_between(
        seed, "change_date", [eid, i], F.col("hire_date"), F.lit(as_of)))
    raises = F.transform(steps, lambda i: uniform_int(
        seed, "raise", [eid, i], 30000, F.col("salary")).cast("int"))
    per = per.select(
        "employee_id", "hire_date", "salary", "k",
        F.when(F.col("k") == 0, F.array(F.col("hire_date")))
        .otherwise(F.concat(F.array(F.col("hire_date")), F.array_sort(change_dates)))
        .alias("dates"),
        F.when(F.col("k") == 0, F.array(F.col("salary")))
        .otherwise(F.concat(F.array_sort(raises), F.array(F.col("salary"))))
        .alias("salaries"))
    per = per.withColumn("__rows", F.size("dates"))
    numbered = start_offsets(per, "employee_id", "__rows", HISTORY_BLOCK)
    return (numbered.select("employee_id", "__start",
                            F.posexplode(F.arrays_zip("dates", "salaries")).alias("pos", "z"))
            .select((F.col("__start") + F.col("pos") + 1).cast("bigint").alias("history_id"),
                    "employee_id", F.col("z.dates").alias("change_date"),
                    F.col("z.salaries").cast("int").alias("new_salary")))


@dataclass(frozen=True)
class HrDataset:
    departments: DataFrame
    positions: DataFrame
    employees: DataFrame
    salary_history: DataFrame


def gen_hr(spark: SparkSession, departments: DataFrame, positions: DataFrame,
           sizes: tuple[int, int, int] = DEFAULT_SIZES, seed: int = DEFAULT_SEED,
           as_of: dt.date = DEFAULT_AS_OF) -> HrDataset:
    deps = gen_departments(departments, positions, sizes[0], seed)
    poss = gen_positions(departments, positions, sizes[1], seed)
    emps = gen_employees(spark, sizes[2], sizes[0], sizes[1], seed, as_of)
    return HrDataset(deps, poss, emps, gen_salary_history(emps, seed, as_of))


def gen_hr_dataset(spark: SparkSession, departments: DataFrame, positions: DataFrame,
                   out_dir: str, sizes: tuple[int, int, int] = DEFAULT_SIZES,
                   seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Generate the four tables, write CSV folders, check keys and references in them.

    Each table is generated once; the checks and the returned row counts read
    the written files.
    """
    made = gen_hr(spark, departments, positions, sizes, seed, as_of)
    names = ("departments", "positions", "employees", "salary_history")
    for name in names:
        write_csv(getattr(made, name), f"{out_dir}/{name}")
    data = HrDataset(*[spark.read.option("header", True).csv(f"{out_dir}/{name}") for name in names])
    checks = [
        (dq_duplicates(data.departments, ["department_id"], "departments"), "departments key"),
        (dq_duplicates(data.positions, ["position_id"], "positions"), "positions key"),
        (dq_duplicates(data.employees, ["employee_id"], "employees"), "employees key"),
        (dq_duplicates(data.salary_history, ["history_id"], "salary_history"), "history key"),
        (dq_orphans(data.employees, F.col("department_id"), data.departments, "department_id"),
         "employee department reference"),
        (dq_orphans(data.employees, F.col("position_id"), data.positions, "position_id"),
         "employee position reference"),
        (dq_orphans(data.salary_history, F.col("employee_id"), data.employees, "employee_id"),
         "history employee reference"),
    ]
    for findings, what in checks:
        require_empty(findings, what)
    counted = [getattr(data, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
               for name in names]
    return reduce(DataFrame.unionByName, counted)


# Jobs over the tables under a folder -----------------------------------------

def _names(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "departments"), read_table(spark, root, "positions")


def gen_departments_job(spark: SparkSession, root: str) -> DataFrame:
    return gen_departments(*_names(spark, root))


def gen_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return gen_positions(*_names(spark, root))


def gen_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return gen_hr(spark, *_names(spark, root)).employees


def gen_salary_history_job(spark: SparkSession, root: str) -> DataFrame:
    return gen_hr(spark, *_names(spark, root)).salary_history


def gen_hr_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    from campusflow.session import new_run_folder
    return gen_hr_dataset(spark, *_names(spark, root), new_run_folder(spark, "gen_hr_dataset"))
