"""Runnable jobs: each takes a session and the folder holding the raw feed
tables (``<name>.parquet``) and returns its result as a DataFrame.

Jobs that only transform are lazy plans over the raw tables. Jobs that model
repeated loads (cursors, two-run refreshes, streams) write their tables into
a fresh folder under the session's shared checkpoint folder and return the
final table read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import marts, staging
from larder.plans.layers import detail_from_feeds
from larder.sources import pages
from larder.sources.raw import Feeds


def _detail(spark: SparkSession, source_dir: str, require_courier: bool = True):
    return detail_from_feeds(Feeds.read(spark, source_dir), require_courier=require_courier)


# --- staging ------------------------------------------------------------------

def stage_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_ranks(Feeds.read(spark, source_dir).loyalty_ranks)


def stage_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_bonus_users(Feeds.read(spark, source_dir).loyalty_users)


def stage_outbox_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_events(Feeds.read(spark, source_dir).bonus_outbox)


def stage_restaurant_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_restaurant_docs(Feeds.read(spark, source_dir).restaurant_docs)


def stage_user_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_user_docs(Feeds.read(spark, source_dir).user_docs)


def stage_order_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_order_docs(Feeds.read(spark, source_dir).order_docs)


def stage_api_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_api_restaurants(Feeds.read(spark, source_dir).api_pages)


def stage_api_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_api_couriers(Feeds.read(spark, source_dir).api_pages)


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_deliveries(Feeds.read(spark, source_dir).api_pages)


def unwrap_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.unwrap_pages(Feeds.read(spark, source_dir).api_pages)


def bad_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds.read(spark, source_dir)
    return staging.bad_payloads(f.bonus_outbox, f.api_pages)


def last_write_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.delivery_last_write_wins(Feeds.read(spark, source_dir).api_pages)


# --- paging ---------------------------------------------------------------------

def read_paged(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.read_paged(Feeds.read(spark, source_dir).api_pages, "couriers")


def read_paged_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.read_paged_per_key(Feeds.read(spark, source_dir).api_pages)


def read_trailing_window(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime = dt.datetime(2023, 3, 1), days_back: int = 7) -> DataFrame:
    return pages.read_trailing_window(Feeds.read(spark, source_dir).api_pages, as_of, days_back)


def page_by_offset(spark: SparkSession, source_dir: str, offset: int = 0, limit: int = 50) -> DataFrame:
    return pages.page_by_offset(_detail(spark, source_dir).dim_couriers, offset, limit)


def sync_deliveries_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.reports import deliveries_per_restaurant
    return deliveries_per_restaurant(Feeds.read(spark, source_dir).api_pages)


# --- detail -----------------------------------------------------------------------

def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_users


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_users.select("user_id", "id")


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_restaurants


def dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_timestamps


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_products


def shared_menu_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).shared_menu_products


def dim_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_couriers


def dim_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_deliveries


def delivery_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).delivery_rejects


def order_courier_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).order_courier_resolution


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).dim_orders


def order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).order_rejects


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).fact_product_sales


def fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).fact_orphans


def fact_line_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).fact_line_conflicts


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _detail(spark, source_dir).delivery_reconciliation


# --- marts ------------------------------------------------------------------------

def settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _detail(spark, source_dir)
    return marts.settlement_report(d.dim_restaurants, d.dim_orders, d.fact_product_sales)


def settlement_report_any_courier(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _detail(spark, source_dir, require_courier=False)
    return marts.settlement_report(d.dim_restaurants, d.dim_orders, d.fact_product_sales)


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _detail(spark, source_dir)
    return marts.courier_ledger(d.dim_couriers, d.dim_orders, d.fact_product_sales, d.dim_deliveries)


def courier_ledger_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _detail(spark, source_dir)
    return marts.courier_ledger_as_written(d.dim_couriers, d.dim_orders, d.fact_product_sales,
                                           d.dim_deliveries)


# --- loads with cursors ---------------------------------------------------------

def _store(spark: SparkSession, label: str):
    from larder.operators.store import TableStore
    from larder.session import run_dir
    return TableStore(spark, run_dir(spark, label))


def _runs_frame(spark: SparkSession, reports, schema: str, cursor_cols) -> DataFrame:
    rows = [(r.run, r.rows, *cursor_cols(r.cursor)) for r in reports]
    return spark.createDataFrame(rows, schema)


def scan_after_id(spark: SparkSession, source_dir: str, cursor: int = -1, limit: int = 100_000) -> DataFrame:
    from larder.operators.incremental import scan_after_id as scan
    return scan(Feeds.read(spark, source_dir).bonus_outbox, cursor, limit)


def scan_after_ts(spark: SparkSession, source_dir: str, cursor_ts: dt.datetime = dt.datetime(2022, 1, 1),
                  cursor_id: str = "", limit: int = 10_000) -> DataFrame:
    from larder.operators.incremental import scan_after_ts as scan
    docs = Feeds.read(spark, source_dir).order_docs.select("_id", "update_ts", "final_status", "date")
    return scan(docs, cursor_ts, cursor_id, limit)


def outbox_catch_up(spark: SparkSession, source_dir: str, limit: int = 100_000) -> DataFrame:
    """Stage the outbox in limited runs from an empty cursor; one row per run."""
    from larder.plans import loads
    store = _store(spark, "outbox-catch-up")
    reports = loads.catch_up(loads.events_feed(limit), store, Feeds.read(spark, source_dir).bonus_outbox)
    return _runs_frame(spark, reports, "run int, rows long, cursor long", lambda c: (c,))


def order_docs_catch_up(spark: SparkSession, source_dir: str, limit: int = 10_000) -> DataFrame:
    """Stage order documents in limited runs on an (update_ts, _id) cursor; one row per run."""
    from larder.plans import loads
    store = _store(spark, "order-docs-catch-up")
    reports = loads.catch_up(loads.orders_feed(limit), store, Feeds.read(spark, source_dir).order_docs)
    return _runs_frame(spark, reports, "run int, rows long, cursor_ts timestamp_ntz, cursor_id string",
                       lambda c: (c[0], c[1] or None))


def restart_after_failed_cursor_write(spark: SparkSession, source_dir: str, limit: int = 100_000,
                                      failing_run: int = 1) -> DataFrame:
    """Outbox load whose run ``failing_run`` dies between data and cursor write,
    restarted from the stored cursor; returns the staged events afterwards."""
    from larder import schemas
    from larder.operators.store import TableStore
    from larder.plans import loads
    store = _store(spark, "restart-after-failure")
    source = Feeds.read(spark, source_dir).bonus_outbox
    feed = loads.events_feed(limit)
    for run in range(1, failing_run + 1):
        try:
            if feed.run(store, source, fail_before_cursor=(run == failing_run)).rows == 0:
                break
        except loads.CursorWriteFailed:
            break
    restarted = TableStore(spark, store.root)
    loads.catch_up(feed, restarted, source)
    return restarted.read("stg_events", schemas.STG_EVENTS)


def load_cursors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cursor of every relational and document feed after staging each to the end."""
    from larder.plans import loads
    store = _store(spark, "load-cursors")
    f = Feeds.read(spark, source_dir)
    for feed, source in [(loads.ranks_feed(), f.loyalty_ranks), (loads.bonus_users_feed(), f.loyalty_users),
                         (loads.events_feed(), f.bonus_outbox), (loads.restaurants_feed(), f.restaurant_docs),
                         (loads.users_feed(), f.user_docs), (loads.orders_feed(), f.order_docs)]:
        loads.catch_up(feed, store, source)
    return loads.cursor_states(store)


def record_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans import loads
    return loads.sync_states(Feeds.read(spark, source_dir).api_pages)


def upsert(spark: SparkSession, source_dir: str, cut: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Staged orders before ``cut`` merged with the newest later version of each order."""
    from larder.operators.merge import upsert as merge
    docs = Feeds.read(spark, source_dir).order_docs
    moment = F.lit(cut).cast("timestamp_ntz")
    target = staging.stage_order_docs(docs.where(F.col("update_ts") < moment))
    batch = staging.stage_order_docs(docs.where(F.col("update_ts") >= moment))
    return merge(target, batch, "object_id")


# --- two-run refreshes -----------------------------------------------------------

def orders_incremental(spark: SparkSession, source_dir: str,
                       cut: dt.datetime = dt.datetime(2023, 2, 1)) -> DataFrame:
    from larder.plans.incremental import orders_two_runs
    return orders_two_runs(Feeds.read(spark, source_dir), cut)


def fact_sales_incremental(spark: SparkSession, source_dir: str,
                           cut: dt.datetime = dt.datetime(2023, 2, 1)) -> DataFrame:
    from larder.plans.incremental import facts_two_runs
    return facts_two_runs(Feeds.read(spark, source_dir), cut)


def settlement_incremental(spark: SparkSession, source_dir: str,
                           cut: dt.datetime = dt.datetime(2023, 2, 15)) -> DataFrame:
    from larder.plans.incremental import settlement_two_runs
    from larder.session import shared_dir
    shared_dir(spark)
    return settlement_two_runs(Feeds.read(spark, source_dir), cut)


def settlement_backfill(spark: SparkSession, source_dir: str,
                        cut: dt.datetime = dt.datetime(2023, 2, 15),
                        since: dt.date = dt.date(2023, 2, 1)) -> DataFrame:
    from larder.plans.incremental import settlement_two_runs
    from larder.session import shared_dir
    shared_dir(spark)
    feeds = Feeds.read(spark, source_dir)
    mart = settlement_two_runs(feeds, cut)
    d = detail_from_feeds(feeds)
    return marts.settlement_backfill(mart, d.dim_restaurants, d.dim_orders, d.fact_product_sales, since)


def courier_ledger_merge(spark: SparkSession, source_dir: str,
                         cut: dt.datetime = dt.datetime(2023, 2, 1)) -> DataFrame:
    from larder.plans.incremental import ledger_two_runs
    return ledger_two_runs(Feeds.read(spark, source_dir), cut, _store(spark, "ledger"))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every layer from the raw feeds into an empty warehouse; rows per written table."""
    from larder.plans.warehouse import Warehouse
    return Warehouse(_store(spark, "warehouse")).refresh(Feeds.read(spark, source_dir))


def warehouse_refresh_second_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two refreshes of the same feeds: rows of every table after each, and whether its stored files stayed the same."""
    from larder.operators.store import TableStore
    from larder.plans.warehouse import SCHEMAS, Warehouse
    from larder.session import together
    store, feeds, rows, files = _store(spark, "warehouse-twice"), Feeds.read(spark, source_dir), [], []
    for _ in range(2):
        store = TableStore(spark, store.root)  # knows only what is stored
        rows.append({r["table_name"]: r["rows"] for r in Warehouse(store).refresh(feeds).collect()})
        seen = [store.files(name).agg(F.count(F.lit(1)), F.sum(F.xxhash64(
            "file_path", "file_size", "file_modification_time").cast("decimal(20,0)"))) for name in SCHEMAS]
        files.append({name: (store.current(name), found) for name, found in zip(SCHEMAS, together(spark, [s.first for s in seen]))})
    return spark.createDataFrame([(name, rows[0][name], rows[1][name], files[0][name] == files[1][name]) for name in rows[0]],
                                 "table_name string, rows_first long, rows_second long, snapshot_unchanged boolean")


def warehouse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row that a refresh into an empty warehouse sets aside, with its table and the first reason."""
    from larder.plans.warehouse import Warehouse
    warehouse = Warehouse(_store(spark, "warehouse-rejects"))
    warehouse.refresh(Feeds.read(spark, source_dir))
    return warehouse.rejects()


def load_metrics(spark: SparkSession, source_dir: str, cut: dt.datetime = dt.datetime(2023, 3, 1, 1, 30)) -> DataFrame:
    """Rows that a refresh inserts and changes in a warehouse last refreshed at ``cut``."""
    from larder.plans.warehouse import Warehouse
    warehouse, feeds = Warehouse(_store(spark, "warehouse-metrics")), Feeds.read(spark, source_dir)
    warehouse.refresh(feeds.before(cut))
    warehouse.refresh(feeds)
    return warehouse.load_metrics()


def check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.field_checks import check_rows as check
    from larder.plans.layers import StagedFromFeeds
    return check(StagedFromFeeds(Feeds.read(spark, source_dir)))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.field_checks import check_foreign_key as check
    from larder.plans.layers import StagedFromFeeds
    return check(StagedFromFeeds(Feeds.read(spark, source_dir)))


def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.menus import menu_price_history as history
    return history(Feeds.read(spark, source_dir).restaurant_docs)


def loyalty_rank_review(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.loyalty import loyalty_rank_review as review
    feeds = Feeds.read(spark, source_dir)
    d = detail_from_feeds(feeds)
    return review(staging.stage_ranks(feeds.loyalty_ranks), staging.stage_bonus_users(feeds.loyalty_users),
                  d.staged.events, d.dim_orders, d.fact_product_sales)


def order_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.amounts import order_amount_reconciliation as report
    return report(_detail(spark, source_dir), Feeds.read(spark, source_dir).order_docs)


def menu_price_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.amounts import menu_price_deviations as report
    d = _detail(spark, source_dir)
    return report(d.dim_orders, d.fact_product_sales, Feeds.read(spark, source_dir).restaurant_docs)


def monthly_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The margin by month, from both marts over one order dimension and one sales fact."""
    from larder.plans.amounts import monthly_margin as report
    d = _detail(spark, source_dir)
    return report(marts.settlement_report(d.dim_restaurants, d.dim_orders, d.fact_product_sales),
                  marts.courier_ledger(d.dim_couriers, d.dim_orders, d.fact_product_sales, d.dim_deliveries))


def settlement_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the streamed settlement still owes for days that it settled before all their rows had arrived."""
    from larder.plans.amounts import settlement_adjustments as report
    d = _detail(spark, source_dir)
    due = marts.settlement_report(d.dim_restaurants, d.dim_orders, d.fact_product_sales)
    return report(stream_settlement(spark, source_dir), due, d.dim_restaurants)


def restaurant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.service import restaurant_scorecard as report
    return report(_detail(spark, source_dir))


def delivery_backfill_plan(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2022, 9, 1),
                           last: dt.date = dt.date(2023, 2, 28)) -> DataFrame:
    from larder.plans.service import delivery_backfill_plan as report
    return report(Feeds.read(spark, source_dir).api_pages, _detail(spark, source_dir), first, last)


def late_orders_unsettled(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.plans.reports import late_orders_unsettled as report
    return report(_detail(spark, source_dir), Feeds.read(spark, source_dir))


# --- streams ------------------------------------------------------------------------

def stream_outbox_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.streaming import jobs as streams
    return streams.stream_outbox_upsert(spark, source_dir)


def stream_order_docs_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.streaming import jobs as streams
    return streams.stream_order_docs_upsert(spark, source_dir)


def stream_delivery_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.streaming import jobs as streams
    return streams.stream_delivery_pages(spark, source_dir)


def stream_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.streaming import jobs as streams
    return streams.stream_product_sales(spark, source_dir)


def stream_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    from larder.streaming import jobs as streams
    return streams.stream_settlement(spark, source_dir)
