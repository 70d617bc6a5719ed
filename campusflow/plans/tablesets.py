"""Seeded relational table sets for the ten exercise domains.

Each set is a dict of DataFrames generated in parallel from ``spark.range``
and seeded draws (no driver loop, no Python per row). The building blocks:

* ``_entity``: n rows with ids 1..n;
* a foreign key is a uniform (or skewed) draw of a parent id;
* child rows per parent come from ``explode(sequence(1, k))`` with a drawn k,
  numbered densely with :func:`campusflow.operators.numbering.start_offsets`;
* a fixed total of children is drawn directly as ``total`` rows with a parent key;
* a subset keeps rows with a drawn chance;
* a full product with a small fixed list (every student gets every subject)
  is an ``explode`` over that list's id range;
* a JSON array column is built per parent row with ``transform`` and
  ``to_json``; an embedded group is a struct (or prefixed columns).

Volumes follow the exercise text at ``scale`` 1. The registered jobs take the
scale from the portal log: one unit per 500 distinct students.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import vocab
from campusflow.functions.draws import (
    chance, choice, date_between, digits, timestamp_between, uniform_fraction, uniform_int,
    weighted,
)
from campusflow.operators.numbering import start_offsets
from campusflow.operators.quality import dq_duplicates, dq_orphans, require_empty
from campusflow.sources.tables import read_table

DEFAULT_SEED = 42
AS_OF = dt.date(2025, 9, 1)
STUDENTS_PER_SCALE_UNIT = 500


def _n(base: int, scale: float) -> int:
    return max(1, int(round(base * scale)))


def _entity(spark: SparkSession, n: int, id_col: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", id_col)


def _ids(*cols: str) -> list[Column]:
    return [F.col(c) for c in cols]


def _full_name(seed: int, tag: str, ids: list[Column]) -> Column:
    return F.concat_ws(" ", choice(seed, f"{tag}_last", ids, vocab.LAST_NAMES),
                       choice(seed, f"{tag}_first", ids, vocab.FIRST_NAMES),
                       choice(seed, f"{tag}_middle", ids, vocab.PATRONYMICS))


def _phone(seed: int, tag: str, ids: list[Column]) -> Column:
    return F.concat(F.lit("+7 9"), digits(seed, f"{tag}_phone", ids, 9))


def _email(seed: int, tag: str, ids: list[Column], id_col: str) -> Column:
    return F.concat(choice(seed, f"{tag}_mail", ids, vocab.EMAIL_WORDS), F.lit("."),
                    F.lit(tag), F.col(id_col).cast("string"), F.lit("@"),
                    choice(seed, f"{tag}_domain", ids, vocab.EMAIL_DOMAINS))


def _address(seed: int, tag: str, ids: list[Column]) -> Column:
    return F.concat(F.lit("г. "), choice(seed, f"{tag}_city", ids, vocab.CITIES),
                    F.lit(", ул. "), choice(seed, f"{tag}_street", ids, vocab.STREETS),
                    F.lit(", д. "), uniform_int(seed, f"{tag}_house", ids, 1, 150).cast("string"))


def _date(seed, tag, ids, start: dt.date, end: dt.date | Column = AS_OF) -> Column:
    end_col = end if isinstance(end, Column) else F.lit(end)
    return date_between(seed, tag, ids, F.lit(start), end_col)


def _children(parents: DataFrame, parent_id: str, child_id: str, lo: int, hi: int,
              seed: int, tag: str) -> DataFrame:
    """k in [lo, hi] child rows per parent, ids 1..total in parent order."""
    counted = parents.select(parent_id, uniform_int(seed, f"{tag}_count", _ids(parent_id),
                                                    lo, hi).alias("__k"))
    numbered = start_offsets(counted, parent_id, "__k")
    return (numbered.select(parent_id, "__start",
                            F.explode(F.sequence(F.lit(1), F.col("__k"))).alias("__seq"))
            .select((F.col("__start") + F.col("__seq")).alias(child_id), parent_id,
                    F.col("__seq").cast("int").alias("seq_in_parent")))


def _with_fixed_total(spark: SparkSession, total: int, child_id: str, parent_id: str,
                      parents: int, seed: int, tag: str) -> DataFrame:
    """Exactly ``total`` children, each with a uniformly drawn parent."""
    return _entity(spark, total, child_id).withColumn(
        parent_id, uniform_int(seed, f"{tag}_parent", _ids(child_id), 1, parents))


def _json_array(k: Column, element: Callable[[Column], Column]) -> Column:
    """JSON text of an array of k generated objects (built on the parent row); '[]' for 0."""
    items = F.transform(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), element)
    return F.when(k > 0, F.to_json(items)).otherwise(F.lit("[]"))


# 1. EV rental ------------------------------------------------------------------

def gen_set_ev_rental(spark: SparkSession, scale: float = 1.0,
                      seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_cars, n_clients = _n(100, scale), _n(500, scale)
    n_rentals, n_stations = _n(3000, scale), _n(20, scale)
    st = _entity(spark, n_stations, "station_id")
    sid = _ids("station_id")
    stations = st.select(
        "station_id", _address(seed, "station", sid).alias("address"),
        choice(seed, "connector", sid, ("Type 2", "CCS", "CHAdeMO", "GB/T")).alias("connector"),
        uniform_int(seed, "slots", sid, 2, 12).cast("int").alias("slots"),
        weighted(seed, "station_status", sid, ("работает", "не работает"), (0.9, 0.1))
        .alias("status"))
    cid = _ids("car_id")

    def charge(i: Column) -> Column:
        ids = [F.col("car_id"), i]
        start = timestamp_between(seed, "charge_start", ids, F.lit(dt.datetime(2024, 1, 1)),
                                  F.lit(dt.datetime(2025, 8, 31)))
        kwh = F.round(uniform_fraction(seed, "charge_kwh", ids) * 70 + 5, 1)
        return F.struct(uniform_int(seed, "charge_station", ids, 1, n_stations).alias("station_id"),
                        start.alias("started_at"),
                        (start + F.expr("INTERVAL 30 MINUTES")
                         + F.make_interval(mins=uniform_int(seed, "charge_len", ids, 0, 150)
                                           .cast("int"))).alias("ended_at"),
                        kwh.alias("kwh"), F.round(kwh * 18.5, 2).alias("cost"))

    cars = _entity(spark, n_cars, "car_id").select(
        "car_id",
        choice(seed, "brand", cid, ("Tesla", "Nissan", "Hyundai", "Kia", "BYD", "Renault"))
        .alias("brand"),
        choice(seed, "model", cid, ("Model 3", "Leaf", "Kona", "EV6", "Atto 3", "Zoe"))
        .alias("model"),
        uniform_int(seed, "year", cid, 2015, 2025).cast("int").alias("year"),
        F.concat(F.lit("A"), digits(seed, "plate", cid, 3), F.lit("МР77")).alias("plate"),
        uniform_int(seed, "range_km", cid, 150, 600).cast("int").alias("range_km"),
        weighted(seed, "car_status", cid, ("доступен", "арендован", "на обслуживании"),
                 (0.6, 0.3, 0.1)).alias("status"),
        F.round(uniform_fraction(seed, "tariff", cid) * 15 + 5, 2).alias("price_per_minute"),
        uniform_int(seed, "car_station", cid, 1, n_stations).alias("parking_station_id"),
        _json_array(uniform_int(seed, "charges", cid, 0, 5).cast("int"), charge)
        .alias("charge_history"))
    kid = _ids("client_id")
    clients = _entity(spark, n_clients, "client_id").select(
        "client_id", _full_name(seed, "client", kid).alias("full_name"),
        digits(seed, "license_series", kid, 4).alias("license_series"),
        digits(seed, "license_number", kid, 6).alias("license_number"),
        _phone(seed, "client", kid).alias("phone"),
        _email(seed, "client", kid, "client_id").alias("email"),
        _date(seed, "client_registered", kid, dt.date(2020, 1, 1)).alias("registered_on"))
    rid = _ids("rental_id")
    start = timestamp_between(seed, "rent_start", rid, F.lit(dt.datetime(2024, 1, 1)),
                              F.lit(dt.datetime(2025, 8, 31)))
    minutes = uniform_int(seed, "rent_minutes", rid, 10, 600)
    odo = uniform_int(seed, "odo", rid, 1000, 90000)
    status = weighted(seed, "rent_status", rid, ("активна", "завершена", "отменена"),
                      (0.05, 0.85, 0.10))
    cost = F.round(minutes * (uniform_fraction(seed, "rent_rate", rid) * 15 + 5), 2)
    rentals = _entity(spark, n_rentals, "rental_id").select(
        "rental_id", uniform_int(seed, "rent_client", rid, 1, n_clients).alias("client_id"),
        uniform_int(seed, "rent_car", rid, 1, n_cars).alias("car_id"),
        start.alias("started_at"),
        (start + F.make_interval(mins=minutes.cast("int"))).alias("ended_at"),
        odo.alias("odometer_start"),
        (odo + uniform_int(seed, "km", rid, 1, 300)).alias("odometer_end"),
        cost.alias("cost"), status.alias("status"),
        F.struct(cost.alias("amount"),
                 choice(seed, "pay_method", rid, ("карта", "СБП", "бонусы")).alias("method"),
                 (start + F.make_interval(mins=minutes.cast("int"))).alias("paid_at"),
                 F.when(status == "отменена", "возврат").otherwise("оплачено").alias("status"))
        .alias("payment"))
    return {"stations": stations, "cars": cars, "clients": clients, "rentals": rentals}


# 2. Bank -----------------------------------------------------------------------

def gen_set_bank(spark: SparkSession, scale: float = 1.0,
                 seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_clients = _n(1000, scale)
    kid = _ids("client_id")
    clients = _entity(spark, n_clients, "client_id").select(
        "client_id", _full_name(seed, "bank_client", kid).alias("full_name"),
        _date(seed, "birth", kid, dt.date(1950, 1, 1), dt.date(2005, 1, 1)).alias("birth_date"),
        F.struct(digits(seed, "passport_series", kid, 4).alias("series"),
                 digits(seed, "passport_number", kid, 6).alias("number"),
                 F.concat(F.lit("ОВД "), choice(seed, "issuer", kid, vocab.CITIES))
                 .alias("issued_by")).alias("passport"),
        _address(seed, "bank_client", kid).alias("address"),
        _phone(seed, "bank_client", kid).alias("phone"),
        _email(seed, "bank_client", kid, "client_id").alias("email"))
    acc = _children(clients, "client_id", "account_id", 1, 3, seed, "accounts")
    aid = _ids("account_id")
    accounts = acc.select(
        "account_id", "client_id",
        F.concat(F.lit("40817810"), digits(seed, "account_no", aid, 12)).alias("account_number"),
        weighted(seed, "account_type", aid, ("дебетовый", "кредитный"), (0.75, 0.25))
        .alias("type"),
        weighted(seed, "currency", aid, ("RUB", "USD", "EUR"), (0.8, 0.1, 0.1)).alias("currency"),
        _date(seed, "opened", aid, dt.date(2015, 1, 1)).alias("opened_on"),
        F.round(uniform_fraction(seed, "balance", aid) * 500000, 2).alias("balance"))
    tx = _children(accounts.select("account_id", "opened_on"), "account_id", "transaction_id",
                   10, 50, seed, "transactions")
    tx = tx.join(accounts.select("account_id", "opened_on"), "account_id")
    tid = _ids("transaction_id")
    kind = weighted(seed, "tx_kind", tid, ("пополнение", "списание"), (0.45, 0.55))
    transactions = tx.select(
        "transaction_id", "account_id",
        date_between(seed, "tx_date", tid, F.col("opened_on"), F.lit(AS_OF)).alias("tx_date"),
        F.round(uniform_fraction(seed, "tx_amount", tid) * 50000 + 10, 2).alias("amount"),
        kind.alias("type"),
        F.when(kind == "пополнение", "Зачисление средств").otherwise(
            choice(seed, "tx_text", tid, ("Покупка", "Перевод", "Оплата услуг", "Снятие наличных")))
        .alias("description"))
    borrowers = clients.select("client_id").filter(chance(seed, "has_credit", kid, 0.2))
    cr = _children(borrowers, "client_id", "credit_id", 1, 1, seed, "credits")
    crid = _ids("credit_id")
    amount = F.round(uniform_fraction(seed, "credit_amount", crid) * 2_000_000 + 50_000, 2)
    rate = F.round(uniform_fraction(seed, "credit_rate", crid) * 20 + 5, 2)
    months = choice(seed, "credit_term", crid, (12, 24, 36, 60, 120))
    monthly = F.round(amount * (rate / 1200) / (F.lit(1) - F.pow(F.lit(1) + rate / 1200, -months)), 2)
    credits = cr.select("credit_id", "client_id", amount.alias("amount"),
                        rate.alias("rate_percent"), months.alias("term_months"),
                        _date(seed, "credit_issued", crid, dt.date(2018, 1, 1)).alias("issued_on"),
                        monthly.alias("monthly_payment"))
    return {"clients": clients, "accounts": accounts, "transactions": transactions,
            "credits": credits}


# 3. Clinic ---------------------------------------------------------------------

DRUGS = ("Парацетамол", "Ибупрофен", "Амоксициллин", "Лоратадин", "Омепразол", "Метформин")
ICD10 = ("J06.9", "I10", "E11.9", "K29.7", "M54.5", "J20.9", "A09", "N39.0")


def gen_set_clinic(spark: SparkSession, scale: float = 1.0,
                   seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_patients, n_doctors = _n(2000, scale), _n(50, scale)
    pid = _ids("patient_id")
    patients = _entity(spark, n_patients, "patient_id").select(
        "patient_id", _full_name(seed, "patient", pid).alias("full_name"),
        _date(seed, "patient_birth", pid, dt.date(1940, 1, 1), dt.date(2024, 1, 1))
        .alias("birth_date"),
        choice(seed, "patient_gender", pid, vocab.GENDERS).alias("gender"),
        digits(seed, "oms", pid, 16).alias("oms_policy"),
        digits(seed, "snils", pid, 11).alias("snils"),
        _address(seed, "patient", pid).alias("address"), _phone(seed, "patient", pid).alias("phone"))
    did = _ids("doctor_id")
    doctors = _entity(spark, n_doctors, "doctor_id").select(
        "doctor_id", _full_name(seed, "doctor", did).alias("full_name"),
        choice(seed, "speciality", did, ("терапевт", "хирург", "невролог", "кардиолог",
                                         "офтальмолог", "эндокринолог")).alias("speciality"),
        uniform_int(seed, "room", did, 101, 450).cast("int").alias("room"))
    v = _children(patients, "patient_id", "visit_id", 5, 10, seed, "visits")
    vid = _ids("visit_id")

    def prescription(i: Column) -> Column:
        ids = [F.col("visit_id"), i]
        return F.struct(choice(seed, "drug", ids, DRUGS).alias("drug"),
                        F.concat(uniform_int(seed, "dose", ids, 1, 3).cast("string"),
                                 F.lit(" табл. в день")).alias("dosage"),
                        F.concat(uniform_int(seed, "course", ids, 3, 14).cast("string"),
                                 F.lit(" дней")).alias("course"))

    visit_at = timestamp_between(seed, "visit_at", vid, F.lit(dt.datetime(2023, 9, 1, 8)),
                                 F.lit(dt.datetime(2025, 8, 31, 18)))
    visits = v.select(
        "visit_id", visit_at.alias("visit_at"), "patient_id",
        uniform_int(seed, "visit_doctor", vid, 1, n_doctors).alias("doctor_id"),
        choice(seed, "diagnosis", vid, ICD10).alias("diagnosis_icd10"),
        choice(seed, "complaint", vid, ("кашель", "головная боль", "боль в спине",
                                        "температура", "слабость")).alias("complaints"),
        _json_array(uniform_int(seed, "rx_count", vid, 0, 3).cast("int"), prescription)
        .alias("prescriptions"))
    sick = visits.filter(chance(seed, "sick_leave", vid, 0.15))
    sick_leaves = sick.select(
        F.col("visit_id").alias("sick_leave_id"), "visit_id",
        F.to_date("visit_at").alias("starts_on"),
        F.date_add(F.to_date("visit_at"), uniform_int(seed, "sick_days", vid, 3, 21).cast("int"))
        .alias("ends_on"), F.col("diagnosis_icd10").alias("diagnosis"))
    return {"patients": patients, "doctors": doctors, "visits": visits,
            "sick_leaves": sick_leaves}


# 4. Students ---------------------------------------------------------------------

def gen_set_students(spark: SparkSession, scale: float = 1.0,
                     seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_groups, per_group = _n(10, scale), 25
    n_subjects, n_teachers = 30, 15
    gid = _ids("group_id")
    groups = _entity(spark, n_groups, "group_id").select(
        "group_id", F.concat(F.lit("Г-"), (F.col("group_id") + 100).cast("string")).alias("number"),
        uniform_int(seed, "course_year", gid, 1, 4).cast("int").alias("course"),
        choice(seed, "institute", gid, ("ИТ", "Экономики", "Физики", "Гуманитарный"))
        .alias("institute"),
        choice(seed, "programme", gid, ("Прикладная информатика", "Экономика", "Физика",
                                        "Лингвистика")).alias("programme"))
    st = _children(groups.select("group_id"), "group_id", "student_id", per_group, per_group,
                   seed, "students")
    sid = _ids("student_id")
    students = st.select(
        "student_id", _full_name(seed, "student", sid).alias("full_name"),
        _date(seed, "student_birth", sid, dt.date(1998, 1, 1), dt.date(2007, 1, 1))
        .alias("birth_date"), "group_id",
        uniform_int(seed, "enrolled", sid, 2021, 2025).cast("int").alias("enrolled_year"),
        weighted(seed, "study_form", sid, ("очная", "заочная"), (0.8, 0.2)).alias("study_form"))
    tid = _ids("teacher_id")
    teachers = _entity(spark, n_teachers, "teacher_id").select(
        "teacher_id", _full_name(seed, "teacher", tid).alias("full_name"),
        choice(seed, "chair", tid, ("Кафедра математики", "Кафедра информатики",
                                    "Кафедра физики", "Кафедра языков")).alias("chair"))
    subid = _ids("subject_id")
    control = weighted(seed, "control", subid, ("экзамен", "зачёт"), (0.5, 0.5))
    subjects = _entity(spark, n_subjects, "subject_id").select(
        "subject_id", F.concat(F.lit("Дисциплина "), F.col("subject_id").cast("string"))
        .alias("title"),
        uniform_int(seed, "semester", subid, 1, 8).cast("int").alias("semester"),
        choice(seed, "hours", subid, (36, 72, 108, 144)).alias("hours"),
        control.alias("control_form"),
        uniform_int(seed, "subject_teacher", subid, 1, n_teachers).alias("teacher_id"))
    every = students.select("student_id").withColumn(
        "subject_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n_subjects))))
    pairs = every.join(subjects.select("subject_id", "control_form"), "subject_id")
    pid = _ids("student_id", "subject_id")
    mark = F.when(F.col("control_form") == "экзамен",
                  weighted(seed, "mark", pid, ("5", "4", "3", "2"), (0.3, 0.4, 0.25, 0.05))
                  ).otherwise(weighted(seed, "pass", pid, ("зачёт", "незачёт"), (0.9, 0.1)))
    grades = pairs.select(
        ((F.col("student_id") - 1) * n_subjects + F.col("subject_id")).alias("grade_id"),
        "student_id", "subject_id",
        _date(seed, "graded_on", pid, dt.date(2024, 12, 20), dt.date(2025, 6, 30))
        .alias("graded_on"), mark.alias("mark"))
    # A group studies what its students are graded in.
    group_subjects = (students.select("group_id", "student_id").join(grades, "student_id")
                      .select("group_id", "subject_id").distinct())
    return {"groups": groups, "students": students, "teachers": teachers,
            "subjects": subjects, "grades": grades, "group_subjects": group_subjects}


# 5. Shop -------------------------------------------------------------------------

def gen_set_shop(spark: SparkSession, scale: float = 1.0,
                 seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_buyers, n_goods = _n(500, scale), _n(1000, scale)
    n_orders, n_reviews = _n(3000, scale), _n(1500, scale)
    bid = _ids("buyer_id")
    buyers = _entity(spark, n_buyers, "buyer_id").select(
        "buyer_id", _email(seed, "buyer", bid, "buyer_id").alias("email"),
        _full_name(seed, "buyer", bid).alias("full_name"), _phone(seed, "buyer", bid).alias("phone"),
        _date(seed, "buyer_registered", bid, dt.date(2020, 1, 1)).alias("registered_on"))
    gid = _ids("good_id")
    category = choice(seed, "category", gid, ("Электроника", "Книги", "Одежда", "Дом", "Спорт"))
    goods = _entity(spark, n_goods, "good_id").select(
        "good_id", F.concat(category, F.lit(" — товар "), F.col("good_id").cast("string"))
        .alias("title"), category.alias("category"),
        F.round(uniform_fraction(seed, "price", gid) * 20000 + 100, 2).alias("price"),
        uniform_int(seed, "stock", gid, 0, 500).cast("int").alias("stock"))
    oid = _ids("order_id")
    orders = _entity(spark, n_orders, "order_id").select(
        "order_id", uniform_int(seed, "order_buyer", oid, 1, n_buyers).alias("buyer_id"),
        _date(seed, "order_date", oid, dt.date(2024, 1, 1)).alias("order_date"),
        weighted(seed, "order_status", oid, ("новый", "оплачен", "отгружен", "доставлен"),
                 (0.1, 0.2, 0.2, 0.5)).alias("status"))
    lines = _children(orders.select("order_id"), "order_id", "line_id", 1, 3, seed, "lines")
    lid = _ids("line_id")
    line_items = (lines.select("order_id", "line_id",
                               uniform_int(seed, "line_good", lid, 1, n_goods).alias("good_id"),
                               uniform_int(seed, "qty", lid, 1, 5).cast("int").alias("quantity"))
                  .join(goods.select("good_id", "price"), "good_id")
                  .select("order_id", "good_id", "quantity",
                          F.round(F.col("price") * (0.8 + uniform_fraction(
                              seed, "line_price", _ids("line_id")) * 0.4), 2)
                          .alias("price_at_order"), "line_id"))
    # One line per (order, good): repeated draws of a good in one order merge.
    order_lines = line_items.groupBy("order_id", "good_id").agg(
        F.sum("quantity").alias("quantity"), F.min("price_at_order").alias("price_at_order"))
    rid = _ids("review_id")
    reviews = _entity(spark, n_reviews, "review_id").select(
        "review_id", uniform_int(seed, "review_buyer", rid, 1, n_buyers).alias("buyer_id"),
        uniform_int(seed, "review_good", rid, 1, n_goods).alias("good_id"),
        weighted(seed, "stars", rid, (5, 4, 3, 2, 1), (0.4, 0.3, 0.15, 0.1, 0.05))
        .cast("int").alias("rating"),
        choice(seed, "review_text", rid, ("Отлично", "Хорошо", "Нормально", "Так себе",
                                          "Плохо")).alias("text"),
        _date(seed, "review_date", rid, dt.date(2024, 1, 1)).alias("review_date"))
    return {"buyers": buyers, "goods": goods, "orders": orders, "order_lines": order_lines,
            "reviews": reviews}


# 6. Real estate ----------------------------------------------------------------------

def gen_set_real_estate(spark: SparkSession, scale: float = 1.0,
                        seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_objects, n_owners, n_deals = _n(2000, scale), _n(300, scale), _n(150, scale)
    oid = _ids("object_id")
    kind = weighted(seed, "object_type", oid, ("квартира", "дом", "коммерческое"),
                    (0.7, 0.2, 0.1))
    objects = _entity(spark, n_objects, "object_id").select(
        "object_id", _address(seed, "object", oid).alias("address"), kind.alias("type"),
        F.round(uniform_fraction(seed, "area", oid) * 180 + 20, 1).alias("area_m2"),
        uniform_int(seed, "rooms", oid, 1, 6).cast("int").alias("rooms"),
        F.when(kind == "дом", F.lit(1)).otherwise(uniform_int(seed, "floor", oid, 1, 25))
        .cast("int").alias("floor"),
        uniform_int(seed, "built", oid, 1950, 2024).cast("int").alias("built_year"),
        F.concat(F.lit("77:"), digits(seed, "cad_a", oid, 2), F.lit(":"),
                 digits(seed, "cad_b", oid, 7), F.lit(":"), digits(seed, "cad_c", oid, 3))
        .alias("cadastral_number"))
    wid = _ids("owner_id")
    owners = _entity(spark, n_owners, "owner_id").select(
        "owner_id", _full_name(seed, "owner", wid).alias("full_name"),
        F.concat(digits(seed, "owner_series", wid, 4), F.lit(" "),
                 digits(seed, "owner_number", wid, 6)).alias("passport"))
    # Shares: 1-3 owners per object, shares in whole percent that sum to 100.
    sh = _children(objects.select("object_id"), "object_id", "share_id", 1, 3, seed, "shares")
    sh = sh.withColumn("__w", uniform_int(seed, "share_weight", _ids("share_id"), 1, 10))
    tot = sh.groupBy("object_id").agg(F.sum("__w").alias("__tw"), F.count("*").alias("__n"))
    sh = sh.join(tot, "object_id")
    pct = F.floor(F.col("__w") * 100 / F.col("__tw"))
    sh = sh.withColumn("__pct", pct)
    fix = sh.groupBy("object_id").agg((F.lit(100) - F.sum("__pct")).alias("__rest"))
    ownership = (sh.join(fix, "object_id")
                 .select("object_id",
                         uniform_int(seed, "share_owner", _ids("share_id"), 1, n_owners)
                         .alias("owner_id"),
                         ((F.col("__pct") + F.when(F.col("seq_in_parent") == 1, F.col("__rest"))
                           .otherwise(0)) / 100).cast("decimal(5,2)").alias("share")))
    ownership = ownership.groupBy("object_id", "owner_id").agg(
        F.sum("share").cast("decimal(5,2)").alias("share"))
    did = _ids("deal_id")
    deals = _entity(spark, n_deals, "deal_id").select(
        "deal_id", _date(seed, "deal_date", did, dt.date(2022, 1, 1)).alias("deal_date"),
        uniform_int(seed, "deal_object", did, 1, n_objects).alias("object_id"),
        uniform_int(seed, "seller", did, 1, n_owners).alias("seller_id"),
        F.pmod(uniform_int(seed, "seller", did, 1, n_owners)
               + uniform_int(seed, "buyer_shift", did, 1, max(1, n_owners - 1)) - 1,
               F.lit(n_owners)).alias("__b"),
        F.round(uniform_fraction(seed, "deal_price", did) * 30_000_000 + 2_000_000, 0)
        .alias("price"),
        _full_name(seed, "notary", did).alias("notary"))
    deals = deals.withColumn("buyer_id", (F.col("__b") + 1).cast("bigint")).drop("__b")
    ph = _children(objects.select("object_id"), "object_id", "price_id", 2, 3, seed, "prices")
    prid = _ids("price_id")
    price_history = ph.select(
        "price_id", "object_id",
        F.date_add(F.lit(dt.date(2021, 1, 1)), (F.col("seq_in_parent") - 1) * 365
                   + uniform_int(seed, "price_day", prid, 0, 300).cast("int")).alias("changed_on"),
        F.round(uniform_fraction(seed, "price_value", prid) * 30_000_000 + 2_000_000, 0)
        .alias("new_price"))
    return {"objects": objects, "owners": owners, "ownership": ownership, "deals": deals,
            "price_history": price_history}


# 7. Vehicles ---------------------------------------------------------------------

def gen_set_vehicles(spark: SparkSession, scale: float = 1.0,
                     seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_owners, n_cars = _n(1000, scale), _n(1200, scale)
    n_fines, n_policies = _n(5000, scale), _n(1500, scale)
    wid = _ids("owner_id")
    owners = _entity(spark, n_owners, "owner_id").select(
        "owner_id", _full_name(seed, "vowner", wid).alias("full_name"),
        F.concat(digits(seed, "dl_series", wid, 4), F.lit(" "), digits(seed, "dl_no", wid, 6))
        .alias("driver_license"),
        _address(seed, "vowner", wid).alias("address"), _phone(seed, "vowner", wid).alias("phone"))
    cid = _ids("car_id")
    # Most cars go to distinct owners; a fifth go to owners drawn again, so some own several.
    first_pass = F.when(F.col("car_id") <= n_owners, F.col("car_id"))
    cars = _entity(spark, n_cars, "car_id").select(
        "car_id", F.concat(F.lit("В"), digits(seed, "vplate", cid, 3), F.lit("ОР199"))
        .alias("plate"),
        choice(seed, "vbrand", cid, ("Lada", "Kia", "Hyundai", "Toyota", "VW", "Skoda"))
        .alias("brand"),
        choice(seed, "vmodel", cid, ("Vesta", "Rio", "Solaris", "Camry", "Polo", "Octavia"))
        .alias("model"),
        uniform_int(seed, "vyear", cid, 2000, 2025).cast("int").alias("year"),
        F.concat(F.lit("XTA"), digits(seed, "vin", cid, 14)).alias("vin"),
        choice(seed, "color", cid, ("белый", "чёрный", "серый", "синий", "красный"))
        .alias("color"),
        F.coalesce(first_pass, uniform_int(seed, "car_owner", cid, 1, n_owners))
        .alias("owner_id"))
    fid = _ids("fine_id")
    fines = _entity(spark, n_fines, "fine_id").select(
        "fine_id", uniform_int(seed, "fine_car", fid, 1, n_cars).alias("car_id"),
        _date(seed, "fine_date", fid, dt.date(2023, 1, 1)).alias("fine_date"),
        choice(seed, "article", fid, ("12.9.2", "12.12.1", "12.16.1", "12.19.1", "12.6"))
        .alias("article"),
        choice(seed, "fine_amount", fid, (500, 1000, 1500, 3000, 5000)).alias("amount"),
        weighted(seed, "fine_paid", fid, ("оплачен", "не оплачен"), (0.7, 0.3)).alias("status"))
    pid = _ids("policy_id")
    starts = _date(seed, "policy_start", pid, dt.date(2023, 1, 1))
    policies = _entity(spark, n_policies, "policy_id").select(
        "policy_id", uniform_int(seed, "policy_car", pid, 1, n_cars).alias("car_id"),
        choice(seed, "insurer", pid, ("Страховая А", "Страховая Б", "Страховая В"))
        .alias("company"), starts.alias("starts_on"),
        F.date_sub(F.add_months(starts, 12), 1).alias("ends_on"),
        F.round(uniform_fraction(seed, "premium", pid) * 20000 + 3000, 2).alias("cost"))
    return {"owners": owners, "cars": cars, "fines": fines, "policies": policies}


# 8. Library ------------------------------------------------------------------------

def gen_set_library(spark: SparkSession, scale: float = 1.0,
                    seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_books, n_readers = _n(500, scale), _n(300, scale)
    n_loans, n_bookings = _n(2000, scale), _n(100, scale)
    bid = _ids("book_id")
    books = _entity(spark, n_books, "book_id").select(
        "book_id", F.concat(F.lit("978-5-"), digits(seed, "isbn", bid, 9)).alias("isbn"),
        F.concat(F.lit("Книга "), F.col("book_id").cast("string")).alias("title"),
        _full_name(seed, "author", bid).alias("author"),
        uniform_int(seed, "published", bid, 1950, 2025).cast("int").alias("year"),
        choice(seed, "publisher", bid, ("Эксмо", "АСТ", "Питер", "Наука")).alias("publisher"),
        choice(seed, "genre", bid, ("роман", "детектив", "учебник", "поэзия", "фантастика"))
        .alias("genre"),
        uniform_int(seed, "copies", bid, 1, 10).cast("int").alias("copies"))
    rid = _ids("reader_id")
    readers = _entity(spark, n_readers, "reader_id").select(
        "reader_id", _full_name(seed, "reader", rid).alias("full_name"),
        _date(seed, "reader_birth", rid, dt.date(1950, 1, 1), dt.date(2015, 1, 1))
        .alias("birth_date"), _address(seed, "reader", rid).alias("address"),
        _phone(seed, "reader", rid).alias("phone"),
        _email(seed, "reader", rid, "reader_id").alias("email"),
        _date(seed, "reader_registered", rid, dt.date(2018, 1, 1)).alias("registered_on"))
    lid = _ids("loan_id")
    issued = _date(seed, "issued", lid, dt.date(2024, 1, 1))
    due = F.date_add(issued, 14)
    returned = F.when(chance(seed, "returned", lid, 0.85),
                      F.date_add(issued, uniform_int(seed, "kept_days", lid, 1, 30).cast("int")))
    loans = _entity(spark, n_loans, "loan_id").select(
        "loan_id", uniform_int(seed, "loan_book", lid, 1, n_books).alias("book_id"),
        uniform_int(seed, "loan_reader", lid, 1, n_readers).alias("reader_id"),
        issued.alias("issued_on"), due.alias("due_on"),
        F.when(returned <= F.lit(AS_OF), returned).alias("returned_on"))
    kid = _ids("booking_id")
    bookings = _entity(spark, n_bookings, "booking_id").select(
        "booking_id", uniform_int(seed, "booking_book", kid, 1, n_books).alias("book_id"),
        uniform_int(seed, "booking_reader", kid, 1, n_readers).alias("reader_id"),
        _date(seed, "booked", kid, dt.date(2025, 1, 1)).alias("booked_on"),
        weighted(seed, "booking_status", kid, ("активна", "исполнена"), (0.4, 0.6))
        .alias("status"))
    return {"books": books, "readers": readers, "loans": loans, "bookings": bookings}


# 9. Support desk ---------------------------------------------------------------------

def gen_set_support_desk(spark: SparkSession, scale: float = 1.0,
                         seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_users, n_agents, n_tickets = _n(1000, scale), 10, _n(5000, scale)
    n_comments = _n(15000, scale)
    uid = _ids("user_id")
    users = _entity(spark, n_users, "user_id").select(
        "user_id", _full_name(seed, "user", uid).alias("full_name"),
        _email(seed, "user", uid, "user_id").alias("email"),
        _phone(seed, "user", uid).alias("phone"),
        weighted(seed, "tier", uid, ("обычный", "премиум"), (0.85, 0.15)).alias("level"))
    categories = spark.createDataFrame(
        [(1, "Доступ", "Вход и пароли"), (2, "Оплата", "Счета и платежи"),
         (3, "Ошибка", "Сбои в работе"), (4, "Доработка", "Пожелания"),
         (5, "Другое", "Прочие вопросы")],
        "category_id bigint, title string, description string")
    aid = _ids("agent_id")
    agents = _entity(spark, n_agents, "agent_id").select(
        "agent_id", _full_name(seed, "agent", aid).alias("full_name"),
        choice(seed, "agent_dept", aid, ("Первая линия", "Вторая линия")).alias("department"))
    tid = _ids("ticket_id")
    created = timestamp_between(seed, "ticket_created", tid, F.lit(dt.datetime(2024, 1, 1)),
                                F.lit(dt.datetime(2025, 8, 31)))
    tickets = _entity(spark, n_tickets, "ticket_id").select(
        "ticket_id", uniform_int(seed, "ticket_user", tid, 1, n_users).alias("user_id"),
        uniform_int(seed, "ticket_category", tid, 1, 5).alias("category_id"),
        F.concat(F.lit("Обращение "), F.col("ticket_id").cast("string")).alias("subject"),
        choice(seed, "ticket_text", tid, ("Не работает вход", "Не прошла оплата",
                                          "Ошибка при сохранении", "Прошу добавить функцию"))
        .alias("description"), created.alias("created_at"),
        weighted(seed, "ticket_status", tid, ("новая", "в работе", "решена", "закрыта"),
                 (0.1, 0.2, 0.3, 0.4)).alias("status"),
        weighted(seed, "priority", tid, ("низкий", "средний", "высокий"), (0.3, 0.5, 0.2))
        .alias("priority"),
        uniform_int(seed, "ticket_agent", tid, 1, n_agents).alias("agent_id"))
    # Exactly n_comments comments, each on a drawn ticket, nested back as JSON.
    comments = _with_fixed_total(spark, n_comments, "comment_id", "ticket_id", n_tickets,
                                 seed, "comment")
    cid = _ids("comment_id")
    by_agent = chance(seed, "comment_by_agent", cid, 0.5)
    comments = comments.join(tickets.select("ticket_id", "user_id", "agent_id", "created_at"),
                             "ticket_id")
    comment = F.struct(
        F.when(by_agent, "agent").otherwise("user").alias("author_type"),
        F.when(by_agent, F.col("agent_id")).otherwise(F.col("user_id")).alias("author_id"),
        choice(seed, "comment_text", cid, ("Проверяем", "Уточните детали", "Спасибо",
                                           "Исправлено", "Проблема осталась")).alias("text"),
        (F.col("created_at") + F.make_interval(
            mins=uniform_int(seed, "comment_delay", cid, 1, 10000).cast("int"))).alias("at"),
        F.col("comment_id").alias("comment_id"))
    nested = comments.groupBy("ticket_id").agg(
        F.to_json(F.array_sort(F.collect_list(comment))).alias("comments"))
    tickets = tickets.join(nested, "ticket_id", "left").select(
        *tickets.columns, F.coalesce("comments", F.lit("[]")).alias("comments"))
    solved = (tickets.filter(F.col("status").isin("решена", "закрыта"))
              .groupBy("agent_id").agg(F.count("*").alias("solved_tickets")))
    agents = agents.join(solved, "agent_id", "left").select(
        *agents.columns, F.coalesce("solved_tickets", F.lit(0)).alias("solved_tickets"))
    return {"users": users, "categories": categories, "agents": agents, "tickets": tickets}


# 10. Food delivery -----------------------------------------------------------------

def gen_set_food_delivery(spark: SparkSession, scale: float = 1.0,
                          seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    n_restaurants, n_clients, n_orders = _n(20, scale), _n(1000, scale), _n(5000, scale)
    rid = _ids("restaurant_id")
    restaurants = _entity(spark, n_restaurants, "restaurant_id").select(
        "restaurant_id", F.concat(F.lit("Ресторан "), F.col("restaurant_id").cast("string"))
        .alias("name"), _address(seed, "restaurant", rid).alias("address"),
        choice(seed, "cuisine", rid, ("русская", "итальянская", "японская", "грузинская"))
        .alias("cuisine"), F.round(uniform_fraction(seed, "rating", rid) * 2 + 3, 1)
        .alias("rating"))
    d = _children(restaurants.select("restaurant_id"), "restaurant_id", "dish_id", 15, 25,
                  seed, "dishes")
    did = _ids("dish_id")
    dishes = d.select(
        "dish_id", F.concat(F.lit("Блюдо "), F.col("dish_id").cast("string")).alias("name"),
        "restaurant_id",
        choice(seed, "dish_category", did, ("суп", "салат", "горячее", "десерт", "напиток"))
        .alias("category"),
        F.round(uniform_fraction(seed, "dish_price", did) * 900 + 150, 2).alias("price"),
        uniform_int(seed, "weight", did, 150, 600).cast("int").alias("weight_g"),
        uniform_int(seed, "kcal", did, 80, 1200).cast("int").alias("calories"))
    kid = _ids("client_id")
    clients = _entity(spark, n_clients, "client_id").select(
        "client_id", _full_name(seed, "diner", kid).alias("full_name"),
        _phone(seed, "diner", kid).alias("phone"),
        _email(seed, "diner", kid, "client_id").alias("email"),
        _address(seed, "diner", kid).alias("address"),
        _date(seed, "diner_registered", kid, dt.date(2021, 1, 1)).alias("registered_on"))
    # A restaurant's dishes are ids first_dish .. first_dish + dish_count - 1.
    menu = dishes.groupBy("restaurant_id").agg(F.min("dish_id").alias("__first"),
                                               F.count("*").alias("__count"))
    oid = _ids("order_id")
    placed = timestamp_between(seed, "order_at", oid, F.lit(dt.datetime(2024, 1, 1, 10)),
                               F.lit(dt.datetime(2025, 8, 31, 22)))
    orders = _entity(spark, n_orders, "order_id").select(
        "order_id", uniform_int(seed, "order_client", oid, 1, n_clients).alias("client_id"),
        uniform_int(seed, "order_restaurant", oid, 1, n_restaurants).alias("restaurant_id"),
        placed.alias("ordered_at"),
        weighted(seed, "food_status", oid, ("принят", "готовится", "доставлен", "отменён"),
                 (0.05, 0.05, 0.8, 0.1)).alias("status"),
        choice(seed, "food_pay", oid, ("карта", "наличные", "СБП")).alias("payment_method"),
        uniform_int(seed, "order_lines", oid, 1, 4).cast("int").alias("__k"))
    orders = orders.join(menu, "restaurant_id")
    line = F.transform(F.sequence(F.lit(1), F.col("__k")), lambda i: F.struct(
        (F.col("__first") + F.pmod(uniform_int(seed, "line_dish", [F.col("order_id"), i], 0,
                                               1 << 30), F.col("__count"))).alias("dish_id"),
        uniform_int(seed, "line_qty", [F.col("order_id"), i], 1, 3).cast("int")
        .alias("quantity")))
    orders = orders.withColumn("__lines", line)
    priced = (orders.select("order_id", F.explode("__lines").alias("l"))
              .select("order_id", "l.dish_id", "l.quantity")
              .join(dishes.select("dish_id", "price"), "dish_id")
              .groupBy("order_id")
              .agg(F.to_json(F.array_sort(F.collect_list(F.struct(
                  "dish_id", "quantity", F.col("price").alias("price_at_order")))))
                  .alias("items"),
                  F.round(F.sum(F.col("price") * F.col("quantity")), 2).alias("total")))
    assigned = F.col("ordered_at") + F.make_interval(
        mins=uniform_int(seed, "assign_delay", oid, 5, 30).cast("int"))
    delivered = assigned + F.make_interval(
        mins=uniform_int(seed, "ride", oid, 15, 90).cast("int"))
    orders = orders.join(priced, "order_id").select(
        "order_id", "client_id", "restaurant_id", "ordered_at", "status",
        F.col("total").alias("total_amount"), "payment_method", "items",
        F.struct(_full_name(seed, "courier", oid).alias("courier"),
                 assigned.alias("assigned_at"),
                 F.when(F.col("status") == "доставлен", delivered).alias("delivered_at"),
                 F.when(F.col("status") == "доставлен", "выполнен")
                 .when(F.col("status") == "отменён", "назначен").otherwise("в пути")
                 .alias("status"),
                 F.when(chance(seed, "other_address", oid, 0.1),
                        _address(seed, "drop", oid)).alias("address")).alias("delivery"))
    return {"restaurants": restaurants, "dishes": dishes, "clients": clients, "orders": orders}


# Writing and checking a set ------------------------------------------------------

# Foreign keys of each set: (child table, column, parent table, parent key).
FOREIGN_KEYS = {
    "ev_rental": [("cars", "parking_station_id", "stations", "station_id"),
                  ("rentals", "client_id", "clients", "client_id"),
                  ("rentals", "car_id", "cars", "car_id")],
    "bank": [("accounts", "client_id", "clients", "client_id"),
             ("transactions", "account_id", "accounts", "account_id"),
             ("credits", "client_id", "clients", "client_id")],
    "clinic": [("visits", "patient_id", "patients", "patient_id"),
               ("visits", "doctor_id", "doctors", "doctor_id"),
               ("sick_leaves", "visit_id", "visits", "visit_id")],
    "students": [("students", "group_id", "groups", "group_id"),
                 ("subjects", "teacher_id", "teachers", "teacher_id"),
                 ("grades", "student_id", "students", "student_id"),
                 ("grades", "subject_id", "subjects", "subject_id"),
                 ("group_subjects", "group_id", "groups", "group_id"),
                 ("group_subjects", "subject_id", "subjects", "subject_id")],
    "shop": [("orders", "buyer_id", "buyers", "buyer_id"),
             ("order_lines", "order_id", "orders", "order_id"),
             ("order_lines", "good_id", "goods", "good_id"),
             ("reviews", "buyer_id", "buyers", "buyer_id"),
             ("reviews", "good_id", "goods", "good_id")],
    "real_estate": [("ownership", "object_id", "objects", "object_id"),
                    ("ownership", "owner_id", "owners", "owner_id"),
                    ("deals", "object_id", "objects", "object_id"),
                    ("deals", "seller_id", "owners", "owner_id"),
                    ("deals", "buyer_id", "owners", "owner_id"),
                    ("price_history", "object_id", "objects", "object_id")],
    "vehicles": [("cars", "owner_id", "owners", "owner_id"),
                 ("fines", "car_id", "cars", "car_id"),
                 ("policies", "car_id", "cars", "car_id")],
    "library": [("loans", "book_id", "books", "book_id"),
                ("loans", "reader_id", "readers", "reader_id"),
                ("bookings", "book_id", "books", "book_id"),
                ("bookings", "reader_id", "readers", "reader_id")],
    "support_desk": [("tickets", "user_id", "users", "user_id"),
                     ("tickets", "category_id", "categories", "category_id"),
                     ("tickets", "agent_id", "agents", "agent_id")],
    "food_delivery": [("dishes", "restaurant_id", "restaurants", "restaurant_id"),
                      ("orders", "client_id", "clients", "client_id"),
                      ("orders", "restaurant_id", "restaurants", "restaurant_id")],
}

# Tables keyed by a pair of references; every other table is keyed by its first column.
COMPOSITE_KEYS = {"ownership": ["object_id", "owner_id"], "order_lines": ["order_id", "good_id"],
                  "group_subjects": ["group_id", "subject_id"]}

GENERATORS = {
    "ev_rental": gen_set_ev_rental, "bank": gen_set_bank, "clinic": gen_set_clinic,
    "students": gen_set_students, "shop": gen_set_shop, "real_estate": gen_set_real_estate,
    "vehicles": gen_set_vehicles, "library": gen_set_library,
    "support_desk": gen_set_support_desk, "food_delivery": gen_set_food_delivery,
}


def write_table_set(spark: SparkSession, name: str, tables: dict[str, DataFrame],
                    out_dir: str) -> DataFrame:
    """Write each table as Parquet, check keys and references in the files, return row counts.

    Struct columns stay nested in Parquet; JSON array columns are text.
    """
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    tables = {table: spark.read.parquet(f"{out_dir}/{table}") for table in tables}
    for table, df in tables.items():
        key = COMPOSITE_KEYS.get(table, [df.columns[0]])
        require_empty(dq_duplicates(df, key, table), f"{name}.{table} key")
    for child, col, parent, pk in FOREIGN_KEYS[name]:
        require_empty(dq_orphans(tables[child], F.col(col), tables[parent], pk),
                      f"{name}.{child}.{col} reference")
    counted = [df.agg(F.lit(table).alias("table_name"), F.count("*").alias("rows"))
               for table, df in tables.items()]
    return reduce(DataFrame.unionByName, counted)


def scale_from_log(spark: SparkSession, root: str) -> float:
    """One scale unit per 500 distinct students of the portal log."""
    students = read_table(spark, root, "user_logs").agg(F.count_distinct("userid")).first()[0]
    return max(students, 1) / STUDENTS_PER_SCALE_UNIT


def _job(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from campusflow.session import new_run_folder
        tables = GENERATORS[name](spark, scale_from_log(spark, root))
        return write_table_set(spark, name, tables, new_run_folder(spark, f"gen_set_{name}"))
    run.__name__ = f"gen_set_{name}_job"
    run.__doc__ = f"Generate, check and write the {name.replace('_', ' ')} set at the log's scale."
    return run


gen_set_ev_rental_job = _job("ev_rental")
gen_set_bank_job = _job("bank")
gen_set_clinic_job = _job("clinic")
gen_set_students_job = _job("students")
gen_set_shop_job = _job("shop")
gen_set_real_estate_job = _job("real_estate")
gen_set_vehicles_job = _job("vehicles")
gen_set_library_job = _job("library")
gen_set_support_desk_job = _job("support_desk")
gen_set_food_delivery_job = _job("food_delivery")
