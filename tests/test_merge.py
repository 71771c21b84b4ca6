"""Upsert, last write wins and surrogate ids."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.merge import assign_ids, hash_ids, last_write_wins, upsert, upsert_newer

SCHEMA = "k string, v long, ts long"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_inserts_overwrites_and_keeps(spark):
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA)
    batch = spark.createDataFrame([("b", 20, 2), ("c", 30, 2)], SCHEMA)
    once = upsert(target, batch, "k")
    assert rows(once) == [("a", 1, 1), ("b", 20, 2), ("c", 30, 2)]
    assert rows(upsert(once, batch, "k")) == rows(once)


def test_upsert_newer_ignores_late_older_rows(spark):
    target = spark.createDataFrame([("a", 5, 10)], SCHEMA)
    late = spark.createDataFrame([("a", 1, 3), ("b", 2, 3)], SCHEMA)
    assert rows(upsert_newer(target, late, "k", ["ts"])) == [("a", 5, 10), ("b", 2, 3)]


def test_last_write_wins_takes_greatest(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 3), ("a", 3, 2), ("b", 9, 0)], SCHEMA)
    assert rows(last_write_wins(df, "k", [F.col("ts").desc()])) == [("a", 2, 3), ("b", 9, 0)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 5), st.integers(0, 9)), max_size=20),
       st.integers(1, 4))
def test_any_split_into_batches_equals_one_load(spark, data, parts):
    full = spark.createDataFrame(data, SCHEMA) if data else spark.createDataFrame([], SCHEMA)
    order = [F.col("ts").desc(), F.col("v").desc()]
    one = last_write_wins(full, "k", order)
    state = spark.createDataFrame([], SCHEMA)
    for i in range(parts):
        chunk = [r for j, r in enumerate(data) if j % parts == i]
        batch = spark.createDataFrame(chunk, SCHEMA) if chunk else spark.createDataFrame([], SCHEMA)
        state = upsert_newer(state, last_write_wins(batch, "k", order), "k", ["ts", "v"])
    assert rows(state) == rows(one)


def test_hash_ids_are_stable(spark):
    a = spark.createDataFrame([("x",), ("y",)], "k string")
    b = spark.createDataFrame([("y",), ("x",), ("z",)], "k string")
    ida = {r.k: r.id for r in hash_ids(a, "k").collect()}
    idb = {r.k: r.id for r in hash_ids(b, "k").collect()}
    assert all(idb[k] == v for k, v in ida.items()) and len(set(idb.values())) == 3


def test_dense_ids_keep_known_keys(spark):
    first = assign_ids(spark.createDataFrame([("b",), ("a",)], "k string"), "k", None)
    known = {r.k: r.id for r in first.collect()}
    assert sorted(known.values()) == [1, 2]
    second = assign_ids(spark.createDataFrame([("c",), ("a",), ("b",), ("d",)], "k string"), "k",
                        first.select("k", "id"))
    got = {r.k: r.id for r in second.collect()}
    assert got["a"] == known["a"] and got["b"] == known["b"]
    assert sorted([got["c"], got["d"]]) == [3, 4]
