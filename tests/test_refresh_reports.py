"""What a refresh wrote and set aside, and how tables are stored; expected rows are worked out by hand."""

import datetime as dt
import json
import os
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import fixture
from larder import schemas
from larder.operators.incremental import read_cursor, write_cursor
from larder.operators.store import BATCHES_TO_MERGE, TableStore
from larder.plans import marts
from larder.plans.layers import detail_from_feeds
from larder.plans.warehouse import SCHEMAS, Warehouse, merge_months
from larder.session import run_dir, together
from larder.sources.raw import Feeds

LATER = fixture.T0 + dt.timedelta(days=90)


def with_rows(spark, feeds: Feeds, **added: list[tuple]) -> Feeds:
    """The feeds with further made-up rows."""
    tables = {name: feeds.table(name) for name in schemas.RAW}
    return Feeds.of(spark, tables | {n: tables[n].union(spark.createDataFrame(rows, schemas.RAW[n])) for n, rows in added.items()})


@pytest.fixture()
def store(spark):
    return TableStore(spark, run_dir(spark, "test-refresh"))


def test_load_metrics_of_a_second_refresh(spark, store):
    """User u2 is renamed, u3 is new, and a payment for order o2 arrives with an id below those already read."""
    payment = json.dumps({"user_id": 1, "order_id": "o2", "product_payments": [{"product_id": "p1", "price": 200, "quantity": 1}]})
    first = fixture.feeds(spark)
    second = with_rows(spark, first, user_docs=[("u2", "Bobby", "bob", LATER), ("u3", "Cy", "cy", LATER)],
                       bonus_outbox=[(0, LATER, "bonus_transaction", payment)])
    Warehouse(store).refresh(first)
    warehouse = Warehouse(TableStore(spark, store.root))
    warehouse.refresh(second)
    got = {r["table_name"]: tuple(r)[1:] for r in warehouse.load_metrics().collect()}
    # The settlement of October is frozen, as November has been settled; the courier's month is not.
    changed = {"stg_users": (1, 1), "dm_users": (1, 1), "stg_events": (1, 0), "fct_product_sales": (1, 0), "dm_courier_ledger": (0, 1)}
    assert len(got) == 19
    assert got == {name: (*changed.get(name, (0, 0)), name not in changed) for name in got}


def test_rejects_are_replaced_on_a_rerun(spark, store):
    """One made-up row for every table and kind of reject."""
    keyless = json.dumps([{"_id": "c3", "name": "Fine"}, {"_id": 4, "name": "No text"}, {"name": "No key"}])
    feeds = with_rows(
        spark, fixture.feeds(spark), loyalty_ranks=[(2, "Odd", Decimal("-1"), None)],
        bonus_outbox=[(20, LATER, "bonus_transaction", '{"cut'), (21, LATER, "user_rank", '{"cut')],
        api_pages=[(90, "couriers", None, None, None, 50, 50, LATER, 503, ""), (91, "couriers", None, None, None, 100, 50, LATER, 200, "[1"),
                   (92, "couriers", None, None, None, 150, 50, LATER, 200, keyless),
                   (93, "deliveries", "r1", LATER, LATER, 0, 50, LATER, 200, json.dumps([{"delivery_id": "d99", "courier_id": "c1", "sum": "9"}]))])
    wanted = sorted([
        ("stg_ranks", "2", "null_threshold"), ("api_pages", "90", "http_error"), ("api_pages", "91", "bad_json"), ("api_pages", "92:1", "no_key"),
        ("api_pages", "92:2", "no_key"), ("dm_deliveries", "d99", "bad_sum"), ("dm_orders", "o4", "no_status"), ("dm_orders", "o5", "no_restaurant"),
        ("dm_orders", "o7", "no_timestamp"), ("dm_orders", "o8", "no_user"), ("dm_orders", "o9", "no_courier"), ("fct_product_sales", "4:1", "no_product"),
        ("fct_product_sales", "6:0", "no_order"), ("fct_product_sales", "20", "bad_json")])
    for _ in range(2):
        warehouse = Warehouse(TableStore(spark, store.root))
        warehouse.refresh(feeds)
        assert sorted(map(tuple, warehouse.rejects().collect())) == wanted
    assert warehouse.table("dm_orders").count() + sum(w[0] == "dm_orders" for w in wanted) == warehouse.table("stg_orders").count()


def test_a_refresh_in_small_runs_searches_each_feed_twice(spark, store):
    Warehouse(store, {"documents": 2, "events": 2}).refresh(fixture.feeds(spark))
    for name in ("stg_orders", "stg_users", "stg_events"):
        assert len(os.listdir(f"{store.root}/{name}_batch".removeprefix("file:"))) == 2


def test_cursors_written_at_the_same_time_are_all_kept(spark, store):
    together(spark, [lambda n=n: write_cursor(store, f"load {n}", {"last_loaded_id": n}) for n in range(5)])
    assert [read_cursor(TableStore(spark, store.root), f"load {n}") for n in range(5)] == [{"last_loaded_id": n} for n in range(5)]


def test_a_failed_step_is_raised_after_the_others_have_ended(spark):
    ended = []
    with pytest.raises(ZeroDivisionError):
        together(spark, [lambda: 1 // 0, lambda: ended.append(spark.range(3).count())])
    assert ended == [3]


def test_tables_are_compared_at_the_same_time(spark, store, monkeypatch):
    begun = threading.Barrier(len(SCHEMAS), timeout=60)
    monkeypatch.setattr(Warehouse, "_written", lambda self, name: (begun.wait(), 0))
    assert Warehouse(store).load_metrics().count() == len(SCHEMAS)


def test_rejected_records_are_parsed_once(spark):
    rejects = detail_from_feeds(fixture.feeds(spark)).delivery_rejects
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(delivery_data") == 1


def paths(store, name) -> set[str]:
    return {r["file_path"] for r in store.files(name).collect()}


def test_a_batch_writes_only_its_own_rows(spark, store):
    rows = lambda *r: spark.createDataFrame(r, "k string, v long, ts long")
    read = lambda: sorted(map(tuple, TableStore(spark, store.root).read("t").collect()))
    assert store.upsert("t", rows(("a", 1, 5), ("b", 2, 5)), "k", order=["ts"]) == 2
    first = paths(store, "t")
    late = rows(("a", 0, 3), ("b", 9, 7), ("c", 3, 1))
    assert store.upsert("t", late, "k", order=["ts"]) == 3
    assert first < paths(store, "t") and read() == [("a", 1, 5), ("b", 9, 7), ("c", 3, 1)]
    store.upsert("t", late, "k", order=["ts"])  # written again after a failure
    assert read() == [("a", 1, 5), ("b", 9, 7), ("c", 3, 1)]
    state = store.current("t")
    assert store.upsert("t", late.where("false"), "k") == 0 and store.current("t") == state


def test_many_batches_are_merged_now_and_then(spark, store):
    for n in range(BATCHES_TO_MERGE ** 2 // 4 + 3):
        store.upsert("t", spark.range(n, n + 3).withColumn("n", F.lit(n)), "id")
    levels = [level for level, _ in json.loads(store.current("t"))["batches"]]
    assert levels == [1, 1, 0, 0, 0]
    got = {r["id"]: r["n"] for r in store.read("t").collect()}
    assert got == {k: min(k, 18) for k in range(21)}


def test_files_of_untouched_months_stay(spark, store):
    def ledger(*rows):
        cents = Decimal("1.00")
        return spark.createDataFrame([(c, "Name", 2022, month, n, *[cents, 5.0, *[cents] * 4]) for c, month, n in rows], schemas.DM_COURIER_LEDGER)

    def merge(rows):
        return merge_months(store, "t", schemas.DM_COURIER_LEDGER, rows, marts.LEDGER_KEY, marts.ledger_month())

    assert merge(ledger(("c1", 10, 1), ("c2", 10, 1), ("c1", 11, 1))) == ["2022-10", "2022-11"]
    before = paths(store, "t")
    assert merge(ledger(("c1", 10, 1), ("c1", 11, 2), ("c3", 12, 1))) == ["2022-11", "2022-12"]
    october = {p for p in before if "2022-10" in p}
    assert october and before & paths(store, "t") == october
    got = sorted((r["courier_id"], r["settlement_month"], r["orders_count"]) for r in store.read("t", schemas.DM_COURIER_LEDGER).collect())
    assert got == [("c1", 10, 1), ("c1", 11, 2), ("c2", 10, 1), ("c3", 12, 1)]
    assert merge(ledger(("c1", 11, 2))) == []
