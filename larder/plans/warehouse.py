"""The whole warehouse refresh over a table store, layer by layer.

Staging loads advance their cursors; the detail layer is rebuilt from the
staged tables, each table computed once, keeping the stored surrogate id of every
known business key and numbering new keys after the greatest id; the settlement
mart is refreshed from its high-water date on and the courier ledger merged.
Only rows that are new or differ are written, and of the marts only the months
that hold such rows. What a refresh sets aside is stored with its reason.
Running the refresh again on the same input changes no table and no id.
Steps that don't need each other's rows run at the same time.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.merge import assign_ids, changed_rows, upsert
from larder.operators.quality import check_unique
from larder.operators.store import TableStore
from larder.plans import loads, marts, staging
from larder.plans.detail import DetailLayer
from larder.plans.rejects import all_rejects
from larder.session import together
from larder.sources.raw import Feeds

log = logging.getLogger(__name__)

STAGED_TABLES = ["stg_ranks", "stg_bonus_users", "stg_events", "stg_restaurants", "stg_users",
                 "stg_orders", "stg_api_restaurants", "stg_couriers", "stg_deliveries"]
DETAIL_TABLES = ["dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders",
                 "fct_product_sales", "dm_couriers", "dm_deliveries"]
MART_TABLES = ["dm_settlement_report", "dm_courier_ledger"]
SCHEMAS = {
    "stg_ranks": schemas.STG_RANKS, "stg_bonus_users": schemas.STG_BONUS_USERS,
    "stg_events": schemas.STG_EVENTS, "stg_restaurants": schemas.STG_DOCUMENT,
    "stg_users": schemas.STG_DOCUMENT, "stg_orders": schemas.STG_DOCUMENT,
    "stg_api_restaurants": schemas.STG_API_RESTAURANTS, "stg_couriers": schemas.STG_COURIERS,
    "stg_deliveries": schemas.STG_DELIVERIES, "dm_users": schemas.DM_USERS,
    "dm_restaurants": schemas.DM_RESTAURANTS, "dm_timestamps": schemas.DM_TIMESTAMPS,
    "dm_products": schemas.DM_PRODUCTS, "dm_orders": schemas.DM_ORDERS,
    "fct_product_sales": schemas.FCT_PRODUCT_SALES, "dm_couriers": schemas.DM_COURIERS,
    "dm_deliveries": schemas.DM_DELIVERIES, "dm_settlement_report": schemas.DM_SETTLEMENT_REPORT,
    "dm_courier_ledger": schemas.DM_COURIER_LEDGER,
}
KEYS = {
    "dm_users": "user_id", "dm_restaurants": "restaurant_id", "dm_timestamps": "ts",
    "dm_products": "product_id", "dm_orders": "order_key", "dm_couriers": "courier_id",
    "dm_deliveries": "delivery_id", "fct_product_sales": ["product_key", "order_key"],
}


class _StoredStaged:
    def __init__(self, store: TableStore):
        self.users = store.read("stg_users", schemas.STG_DOCUMENT)
        self.restaurants = store.read("stg_restaurants", schemas.STG_DOCUMENT)
        self.orders = store.read("stg_orders", schemas.STG_DOCUMENT)
        self.events = store.read("stg_events", schemas.STG_EVENTS)
        self.couriers = store.read("stg_couriers", schemas.STG_COURIERS)
        self.deliveries = store.read("stg_deliveries", schemas.STG_DELIVERIES)


# Surrogate ids, which say nothing about whether a row has changed.
SURROGATES = {"dm_products": ["restaurant_id"], "dm_orders": ["restaurant_id", "timestamp_id", "user_id", "courier_id"],
              "fct_product_sales": ["product_id", "order_id"]}
STAGED_KEYS = {"stg_ranks": "id", "stg_bonus_users": "id", "stg_events": "id", "stg_restaurants": "object_id", "stg_users": "object_id",
               "stg_orders": "object_id", "stg_api_restaurants": "restaurant_id", "stg_couriers": "courier_id",
               "stg_deliveries": "delivery_id"}
TABLE_KEYS = {**STAGED_KEYS, **KEYS, "dm_settlement_report": marts.SETTLEMENT_KEY, "dm_courier_ledger": marts.LEDGER_KEY}
REJECTS = "warehouse_rejects"


class Warehouse:
    def __init__(self, store: TableStore, batch_limits: dict | None = None):
        self.store = store
        self.limits = batch_limits or {}
        self.before: dict[str, str | None] = {}

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, SCHEMAS[name])

    # --- staging -------------------------------------------------------------

    def stage(self, feeds: Feeds) -> None:
        lim = self.limits.get
        pages = feeds.api_pages
        together(self.store.spark, [
            partial(self._merge, "stg_deliveries", staging.stage_deliveries(pages)),
            *[partial(loads.catch_up, feed, self.store, source) for feed, source in [
                (loads.orders_feed(lim("documents", loads.DOCUMENTS_BATCH)), feeds.order_docs),
                (loads.users_feed(lim("documents", loads.DOCUMENTS_BATCH)), feeds.user_docs),
                (loads.restaurants_feed(lim("documents", loads.DOCUMENTS_BATCH)), feeds.restaurant_docs),
                (loads.bonus_users_feed(lim("bonus_users", loads.BONUS_USERS_BATCH)), feeds.loyalty_users),
                (loads.ranks_feed(lim("ranks", loads.RANKS_BATCH)), feeds.loyalty_ranks)]],
            partial(self._stage_events, loads.events_feed(lim("events", loads.EVENTS_BATCH)), feeds.bonus_outbox),
            partial(self._merge, "stg_couriers", staging.stage_api_couriers(pages)),
            partial(self._merge, "stg_api_restaurants", staging.stage_api_restaurants(pages))])
        for row in loads.sync_states(pages).collect():
            loads.write_cursor(self.store, row["workflow_key"],
                               {"last_updated": row["last_updated"].isoformat(sep=" "),
                                "last_restaurant_id": row["last_restaurant_id"]})

    def _stage_events(self, feed: loads.IdFeed, outbox: DataFrame) -> None:
        loads.catch_up(feed, self.store, outbox)
        loads.stage_late_ids(feed, self.store, outbox)

    # --- detail ----------------------------------------------------------------

    def _stored_ids(self, rows: DataFrame, key: str, dim: str) -> DataFrame:
        existing = self.table(dim).select(key, "id") if self.store.exists(dim) else None
        return assign_ids(rows, key, existing)

    def detail(self, require_courier: bool = True) -> DetailLayer:
        """Compute every detail table once, later ones from the rows written for earlier ones."""
        layer = DetailLayer(_StoredStaged(self.store), ids=self._stored_ids, require_courier=require_courier)
        steps = lambda *chains: together(self.store.spark, [partial(self._compute, layer, chain) for chain in chains])
        steps([(None, "order_docs"), ("dm_timestamps", "dim_timestamps")], [("dm_deliveries", "dim_deliveries")],
              [("dm_users", "dim_users")], [("dm_couriers", "dim_couriers")],
              [("dm_restaurants", "dim_restaurants"), ("dm_products", "dim_products")])
        steps([(None, "order_checks"), ("dm_orders", "dim_orders")])
        steps([(None, "payment_lines"), ("fct_product_sales", "fact_product_sales")])
        return layer

    def _compute(self, layer: DetailLayer, parts: list[tuple[str | None, str]]) -> None:
        """Write parts of the layer once each, in turn, and merge those that are tables into the stored ones."""
        for name, part in parts:
            rows = self.store.snapshot(f"refreshed/{part}", getattr(layer, part))
            setattr(layer, part, rows)
            if name:
                self._merge(name, rows)
            if "id" in rows.columns:
                check_unique(self.table(name), "id", name)

    # --- marts -----------------------------------------------------------------

    def marts(self, layer: DetailLayer) -> None:
        settled = self.table("dm_settlement_report").agg(F.max("settlement_date")).first()[0] or marts.EPOCH
        together(self.store.spark, [
            partial(self._merge_months, "dm_settlement_report", marts.settlement_report(
                layer.dim_restaurants, layer.dim_orders, layer.fact_product_sales, since=settled), marts.settlement_month()),
            partial(self._merge_months, "dm_courier_ledger", marts.courier_ledger(
                layer.dim_couriers, layer.dim_orders, layer.fact_product_sales, layer.dim_deliveries), marts.ledger_month())])

    # --- all layers ------------------------------------------------------------

    def refresh(self, feeds: Feeds) -> DataFrame:
        """Run every layer and return the row count of every table."""
        self.before = {name: self.store.current(name) for name in SCHEMAS}
        self.stage(feeds)
        layer = self.detail()
        together(self.store.spark, [partial(self.store_rejects, feeds, layer), partial(self.marts, layer)])
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        counts = []
        names = STAGED_TABLES + DETAIL_TABLES + MART_TABLES
        for name, n in zip(names, together(self.store.spark, [self.table(name).count for name in names])):
            if n == 0:
                log.warning("table %s has no rows", name)
            counts.append((name, n))
        return self.store.spark.createDataFrame(counts, "table_name string, rows long")

    def load_metrics(self) -> DataFrame:
        """Rows that the last refresh inserted into each table and changed in it, from its state before and after.

        A row that several batches touched counts once. ``warning`` marks tables that nothing was loaded into.
        """
        counts = []
        names = STAGED_TABLES + DETAIL_TABLES + MART_TABLES
        for name, (inserted, updated) in zip(names, together(self.store.spark, [partial(self._written, name) for name in names])):
            if not inserted + updated:
                log.warning("nothing new was loaded into %s", name)
            counts.append((name, inserted, updated, not inserted + updated))
        return self.store.spark.createDataFrame(
            counts, "table_name string, rows_inserted long, rows_updated long, warning boolean")

    def _written(self, name: str) -> tuple[int, int]:
        """Rows that the last refresh inserted into a table and changed in it."""
        if self.before.get(name) == self.store.current(name):
            return 0, 0
        old = self.store.read_state(self.before[name], SCHEMAS[name])
        changes = changed_rows(old, self.table(name), TABLE_KEYS[name], ignore=["id", *SURROGATES.get(name, [])]
                               if name in DETAIL_TABLES else ())
        return tuple(changes.agg(F.count_if("_new"), F.count_if(~F.col("_new"))).first())

    def store_rejects(self, feeds: Feeds, layer: DetailLayer) -> None:
        """Replace the stored rejects by those of this refresh, and log how many there are for each reason."""
        fresh = self.store.snapshot("refreshed/rejects", all_rejects(feeds.loyalty_ranks, feeds.api_pages, layer))
        schema = "table_name string, row_key string, reason string"
        old = self.store.read(REJECTS, schema)
        if not self.store.exists(REJECTS) or not fresh.exceptAll(old).isEmpty() or not old.exceptAll(fresh).isEmpty():
            self.store.write(REJECTS, fresh)
        for r in fresh.groupBy("table_name", "reason").count().orderBy("table_name", "reason").collect():
            log.info("%s: %d rows set aside as %s", r["table_name"], r["count"], r["reason"])

    def rejects(self) -> DataFrame:
        return self.store.read(REJECTS)

    def _merge(self, name: str, fresh: DataFrame) -> None:
        """Upsert the rows of ``fresh`` that are new or differ from the stored ones."""
        fresh = fresh.select(*schemas.columns(SCHEMAS[name]))
        rows = self.store.upsert(name, changed_rows(self.table(name), fresh, TABLE_KEYS[name]).drop("_new"), TABLE_KEYS[name])
        log.info("wrote %d rows of %s", rows, name)

    def _merge_months(self, name: str, fresh: DataFrame, month: Column) -> None:
        """Merge recomputed mart rows, rewriting only the months in which a row is new or differs."""
        merge_months(self.store, name, SCHEMAS[name], fresh, TABLE_KEYS[name], month)


def merge_months(store: TableStore, name: str, schema, fresh: DataFrame, key: list[str], month: Column) -> list[str]:
    """Upsert ``fresh`` into a table that is stored by month; files of months without a change stay. Returns the others."""
    fresh = store.snapshot(f"refreshed/{name}", fresh.select(*schemas.columns(schema)))
    current = store.read(name, schema)
    changed = changed_rows(current, fresh, key).select(month.cast("string").alias("_month")).distinct()
    merged = upsert(current, fresh, key).withColumn("_month", month.cast("string")).join(changed, "_month", "left_semi")
    return store.write_months(name, merged.drop("_month"), month)
