"""The stored refresh: counts per table match the jobs, and a rerun is a no-op."""

from conftest import data_dir
from larder import jobs
from larder.operators.store import TableStore
from larder.plans.warehouse import DETAIL_TABLES, MART_TABLES, STAGED_TABLES, Warehouse
from larder.session import run_dir
from larder.sources.raw import Feeds


def test_refresh_counts_and_rerun(spark):
    source = data_dir("sf0.001")
    store = TableStore(spark, run_dir(spark, "test-warehouse"))
    limits = {"ranks": None, "bonus_users": None}
    counts = {r.table_name: r.rows for r in Warehouse(store, limits).refresh(Feeds.read(spark, source)).collect()}
    assert counts["dm_orders"] == jobs.dim_orders(spark, source).count()
    assert counts["fct_product_sales"] == jobs.fact_product_sales(spark, source).count()
    assert counts["dm_settlement_report"] == jobs.settlement_report(spark, source).count()
    assert counts["dm_courier_ledger"] == jobs.courier_ledger(spark, source).count()
    before = dict(store._current)
    ids = sorted(store.read("dm_orders").select("order_key", "id").collect())
    again = Warehouse(TableStore(spark, store.root), limits)
    again.refresh(Feeds.read(spark, source))
    tables = STAGED_TABLES + DETAIL_TABLES + MART_TABLES + ["cursors"]
    changed = [n for n in tables if again.store.current(n) != before.get(n)]
    assert changed == []
    assert sorted(again.store.read("dm_orders").select("order_key", "id").collect()) == ids
