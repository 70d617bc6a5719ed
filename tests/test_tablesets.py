"""Properties of the ten generated table sets."""

import json

import pytest
from pyspark.sql import functions as F

from campusflow.plans import tablesets as ts


@pytest.mark.parametrize("name", sorted(ts.GENERATORS))
def test_set_writes_with_keys_and_references(spark, scratch_dir, name):
    tables = ts.GENERATORS[name](spark, 0.2, seed=11)
    counts = {r.table_name: r.rows for r in
              ts.write_table_set(spark, name, tables, f"{scratch_dir}/set-{name}").collect()}
    assert set(counts) == set(tables) and all(v > 0 for v in counts.values())
    again = ts.GENERATORS[name](spark, 0.2, seed=11)
    first = sorted(tables)[0]
    assert sorted(map(tuple, tables[first].collect())) == sorted(
        map(tuple, again[first].collect()))


def test_bank_volumes(spark):
    t = ts.gen_set_bank(spark, 1.0)
    per_client = t["accounts"].groupBy("client_id").count().agg(
        F.min("count"), F.max("count")).first()
    assert (per_client[0], per_client[1]) == (1, 3)
    per_account = t["transactions"].groupBy("account_id").count().agg(
        F.min("count"), F.max("count")).first()
    assert per_account[0] >= 10 and per_account[1] <= 50
    share = t["credits"].select("client_id").distinct().count() / t["clients"].count()
    assert 0.15 < share < 0.25


def test_students_get_every_subject(spark):
    t = ts.gen_set_students(spark, 1.0)
    assert t["students"].count() == 250
    assert t["grades"].count() == 250 * 30
    assert t["grades"].select("student_id", "subject_id").distinct().count() == 250 * 30
    assert t["group_subjects"].count() == 10 * 30


def test_support_desk_exact_comment_total(spark):
    t = ts.gen_set_support_desk(spark, 1.0)
    total = sum(len(json.loads(r.comments)) for r in t["tickets"].select("comments").collect())
    assert total == 15000
    solved = t["tickets"].filter("status IN ('решена', 'закрыта')").count()
    assert t["agents"].agg(F.sum("solved_tickets")).first()[0] == solved


def test_food_delivery_dishes_come_from_the_order_restaurant(spark):
    t = ts.gen_set_food_delivery(spark, 1.0)
    dish_home = {r.dish_id: r.restaurant_id for r in t["dishes"].collect()}
    for r in t["orders"].select("restaurant_id", "items").collect():
        items = json.loads(r.items)
        assert items and all(dish_home[i["dish_id"]] == r.restaurant_id for i in items)


def test_real_estate_shares_sum_to_one(spark):
    t = ts.gen_set_real_estate(spark, 1.0)
    sums = t["ownership"].groupBy("object_id").agg(F.sum("share").alias("s"))
    assert sums.filter(F.col("s") != 1).count() == 0
    per = t["price_history"].groupBy("object_id").count().agg(F.min("count"), F.max("count"))
    assert tuple(per.first()) == (2, 3)
