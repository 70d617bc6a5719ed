"""Versions of a store: small updates write few parts, readers keep their version, failed runs publish nothing."""

import pytest
from pyspark.sql import types as T

from campusflow.sources import catalog
from campusflow.sources.store import Store, changed_parts

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def rows(df) -> dict:
    return {r.k: r.v for r in df.collect()}


def put(store: Store, values: dict, marks=None):
    before = store.current()
    new = store.spark.createDataFrame(list(values.items()), SCHEMA)
    parts = store.buckets_of(new, before, ["k"])
    held = store.read("t", SCHEMA, before, parts)
    return store.publish(before, {"t": store.write_buckets(held.join(new, "k", "left_anti").unionByName(new), before, ["k"])}, marks)


def test_an_update_writes_only_the_parts_of_its_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path), buckets=64)
    assert store.current().number == 0 and rows(store.read("t", SCHEMA)) == {}
    first = put(store, {k: "old" for k in range(1000)})
    opened = store.read("t", SCHEMA)
    second = put(store, {k: "new" for k in range(0, 1000, 100)}, {"batch": "7"})
    assert 0 < len(changed_parts("t", first, second)) <= 10
    assert rows(store.read("t", SCHEMA)) == {k: "old" if k % 100 else "new" for k in range(1000)}
    assert set(rows(opened).values()) == set(rows(store.read("t", SCHEMA, first)).values()) == {"old"}
    again = Store(spark, str(tmp_path), buckets=8).current()  # another session finds the same version
    assert (again.number, again.marks, again.buckets) == (2, {"batch": "7"}, 64) and again.tables == second.tables


def test_nothing_is_seen_before_it_is_published(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = put(store, {1: "a"})
    store.write_buckets(spark.createDataFrame([(1, "lost")], SCHEMA), first, ["k"])  # as left by a run that stopped
    assert store.current() == first and rows(store.read("t", SCHEMA)) == {1: "a"}
    store.publish(first, {})
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.publish(first, {"t": {0: None}})


def test_parts_without_keys_are_compacted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for k in range(3):
        before = store.current()
        store.publish(before, {"log": store.write_part(spark.createDataFrame([(k, "x"), (k, "x")], SCHEMA), before)})
    assert store.read("log", SCHEMA).count() == 6
    assert len(store.compact("log", SCHEMA).tables["log"]) == 1 and store.read("log", SCHEMA).count() == 6


def test_sql_users_see_the_files_under_the_tables_name(spark, tmp_path):
    store, name = Store(spark, str(tmp_path)), "store_test.t"
    catalog.ensure_schema(spark, "store_test")
    catalog.ensure_table(spark, name, SCHEMA)
    for values in ({1: "a"}, {k: "b" for k in range(50)}):
        catalog.publish_files(spark, name, sorted(put(store, values).tables["t"].values()))
        assert rows(spark.table(name)) == values == rows(catalog.read_current(spark, name, SCHEMA))
    path = catalog.write_version(spark, name, spark.createDataFrame([(9, "c")], SCHEMA))
    catalog.publish_version(spark, name, path)
    assert rows(spark.table(name)) == {9: "c"} == rows(catalog.read_current(spark, name, SCHEMA))
