"""Physical plans of the lazy jobs: no Python UDF, no pairing of all rows, filters pushed."""

import re

import pytest

from conftest import data_dir
from larder import jobs

LAZY = ["stage_order_docs", "stage_deliveries", "unwrap_pages", "bad_payloads", "last_write_wins",
        "read_paged_per_key", "read_trailing_window", "sync_deliveries_per_restaurant", "dim_users",
        "dim_restaurants", "dim_timestamps", "dim_products", "shared_menu_products", "dim_couriers",
        "dim_deliveries", "delivery_rejects", "order_courier_resolution", "dim_orders", "order_rejects",
        "fact_product_sales", "fact_orphans", "fact_line_conflicts", "delivery_reconciliation",
        "settlement_report", "settlement_report_any_courier", "courier_ledger", "courier_ledger_as_written",
        "upsert", "scan_after_id", "scan_after_ts", "record_sync"]
# Windows without a partition key run only over bounded inputs: one page of couriers, or
# one row per calendar day.
BOUNDED_SINGLE_PARTITION = {"page_by_offset", "late_orders_unsettled"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in text, f"{name} gathers all rows in one partition"


def test_cut_is_pushed_into_scans(spark):
    from larder.sources.raw import Feeds
    import datetime as dt
    df = Feeds.read(spark, data_dir("sf0.001")).before(dt.datetime(2023, 1, 1)).order_docs.select("_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(update_ts), LessThan(update_ts" in text
    assert "ReadSchema: struct<_id:string,update_ts:timestamp_ntz>" in text


@pytest.mark.parametrize("name", ["dim_orders", "settlement_report", "courier_ledger"])
def test_order_scans_leave_out_items_and_history(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "final_status" in text and "order_items" not in text and "statuses" not in text


@pytest.mark.parametrize("name", ["settlement_report", "courier_ledger"])
def test_marts_scan_orders_twice_at_most(spark, name):
    """Once for the sales lines' orders and once for the orders that are summed up."""
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert text.count("final_status:string") <= 2


def test_no_page_body_passes_through_one_task(spark):
    """Only the page number that ends the reading is found in one task."""
    text = plan(jobs.read_paged(spark, data_dir("sf0.001")))
    assert "Window [row_number() windowspecdefinition(page_offset" in re.sub(r"#\d+L?", "", text)
    for line in text.splitlines():
        if "SinglePartition" in line:
            assert "parsed" not in line and "records" not in line and "body" not in line
