"""Feeds read as streams, and the stored tables that each micro-batch keeps current.

A feed is a Parquet table that files are added to. Every micro-batch is merged into
stored tables by an upsert that writes the batch's rows alone, so a batch replayed
after a failure changes nothing. The checkpoint folder records which files were
consumed: a query started again on the same checkpoint resumes where it stopped.

Payments can arrive before their order. All payment lines are therefore stored by
product and order, and the sales fact is what these lines give with the products and
orders known now: a line waits in the table until its order is there.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import json as J
from larder.operators.merge import last_write_wins
from larder.operators.store import TableStore
from larder.plans import marts, staging
from larder.plans.detail import DetailLayer, fact_columns, typed_payment_lines
from larder.plans.warehouse import merge_months
from larder.sources import pages
from larder.sources.raw import Feeds

Handler = Callable[[DataFrame, int], None]

BYTES_PER_BATCH = 1 << 30  # of each feed; every micro-batch reads stored tables, so there should be few
RECORDS_SCHEMA = "{key} string, {data} string, update_ts timestamp_ntz, page_id long, position int"
LINES = "fct_payment_lines"


def feed_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw feed as a stream of the files in its table, which may be a folder or a single file.

    A micro-batch takes ``BYTES_PER_BATCH`` of them, or ``files_per_batch`` files.
    """
    path = f"{source_dir.rstrip('/')}/{{{name}.parquet}}"  # a pattern may stand for a single file, a path may not
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.schema(schemas.RAW[name]).option(*size).parquet(path)


def run_available(stream: DataFrame, checkpoint: str, handle: Handler) -> None:
    """Consume everything that has arrived, in micro-batches, then stop."""
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# --- micro-batch handlers -----------------------------------------------------

def events_upsert(store: TableStore) -> Handler:
    """Upsert outbox events on id into ``stg_events``; of an event delivered twice in a batch the latest counts."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        rows = last_write_wins(staging.stage_events(batch), "id", [F.desc("event_ts"), F.desc("event_type"), F.desc("event_value")])
        store.upsert("stg_events", rows, "id")
    return handle


def documents_upsert(store: TableStore, table: str, schema) -> Handler:
    """Newest version per ``_id`` of the batch, replacing a stored row only when newer."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        store.upsert(table, staging.newest_documents(batch, schema), "object_id", order=["update_ts"])
    return handle


def records_upsert(store: TableStore, resource: str, path: str, key: str, data: str) -> Handler:
    """Unwrap the responses of one API resource; a stored record gives way only to one of a
    greater (fetched_at, page_id, position)."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        newest = pages.newest_records(batch, resource, path, key)
        store.upsert(f"records_{resource}", newest.select(
            key, J.canonical_variant_json(F.col("record")).alias(data), F.col("fetched_at").alias("update_ts"), "page_id",
            F.col("position").cast("int").alias("position")), key, order=["update_ts", "page_id", "position"])
    return handle


def deliveries_upsert(store: TableStore) -> Handler:
    """Keep delivery records current and set failed and unreadable responses aside."""
    records = records_upsert(store, "deliveries", "$.delivery_id", "delivery_id", "delivery_data")

    def handle(batch: DataFrame, epoch: int) -> None:
        records(batch, epoch)
        store.upsert("stg_page_quarantine", staging.page_quarantine(batch, "deliveries"), "page_id")
    return handle


def staged_records(store: TableStore, resource: str, key: str, data: str) -> DataFrame:
    return store.read(f"records_{resource}", RECORDS_SCHEMA.format(key=key, data=data)).select(key, data, "update_ts")


# --- facts and settlement kept current ---------------------------------------------

class StoredStaged:
    """Staged tables as currently stored, for the detail layer."""

    def __init__(self, store: TableStore, restaurants: DataFrame, users: DataFrame):
        self.restaurants = restaurants
        self.users = users
        self.orders = store.read("stg_orders", schemas.STG_DOCUMENT)
        self.events = store.read("stg_events", schemas.STG_EVENTS)
        self.couriers = staged_records(store, "couriers", "courier_id", "courier_data")
        self.deliveries = staged_records(store, "deliveries", "delivery_id", "delivery_data")


def lines_upsert(store: TableStore) -> Handler:
    """Store the usable payment lines of a batch of events; per product and order the greatest
    (event id, position) wins, in whatever order the events arrive."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        usable = typed_payment_lines(batch).where("product_key IS NOT NULL AND order_key IS NOT NULL AND price_raw IS NOT NULL AND count IS NOT NULL")
        key, order = ["product_key", "order_key"], ["event_id", "position"]
        store.upsert(LINES, last_write_wins(usable, key, [F.desc(c) for c in order]), key, order=order)
    return handle


def current_facts(store: TableStore, layer: DetailLayer) -> DataFrame:
    """The sales fact: stored lines whose product and order are known by now."""
    products = layer.dim_products.select(F.col("product_id").alias("product_key"), F.col("id").alias("product_id"))
    orders = layer.dim_orders.select("order_key", F.col("id").alias("order_id"))
    return fact_columns(store.read(LINES).join(products, "product_key").join(orders, "order_key"))


class SalesStream:
    """Outbox, orders and API responses as one stream with one checkpoint.

    Each micro-batch stages its rows and stores its payment lines; what the sales fact
    holds follows from them. With ``settle`` the settlement mart is then recomputed from its
    latest day on.
    """

    FEEDS = ("bonus_outbox", "order_docs", "api_pages")

    def __init__(self, spark: SparkSession, source_dir: str, root: str, settle: bool = False):
        self.spark, self.source_dir, self.root, self.settle = spark, source_dir, root, settle
        self.store = TableStore(spark, f"{root}/warehouse")
        feeds = Feeds.read(spark, source_dir)
        self.restaurants = self.store.snapshot("restaurants", staging.stage_restaurant_docs(feeds.restaurant_docs))
        self.users = self.store.snapshot("users", staging.stage_user_docs(feeds.user_docs))
        self.handlers = {
            "bonus_outbox": [events_upsert(self.store), lines_upsert(self.store)],
            "order_docs": [documents_upsert(self.store, "stg_orders", schemas.ORDER_DOCS)],
            "api_pages": [records_upsert(self.store, "couriers", "$._id", "courier_id", "courier_data"), deliveries_upsert(self.store)],
        }

    def run(self, files_per_batch: int | None = None) -> None:
        """Consume what has arrived since the last run, then stop."""
        whole = None
        for name in self.FEEDS:
            rows = feed_stream(self.spark, self.source_dir, name, files_per_batch)
            rows = rows.select(*[(F.struct("*") if feed == name else F.lit(None).cast(schemas.RAW[feed])).alias(feed) for feed in self.FEEDS])
            whole = rows if whole is None else whole.union(rows)
        run_available(whole, f"{self.root}/checkpoint", self._handle)

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        for name, handlers in self.handlers.items():
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            for handle in handlers:
                handle(rows, epoch)
        if self.settle:
            layer = self.layer()
            settled = self.settlement().agg(F.max("settlement_date")).first()[0] or marts.EPOCH
            report = marts.settlement_report(layer.dim_restaurants, layer.dim_orders, current_facts(self.store, layer), since=settled)
            merge_months(self.store, "dm_settlement_report", schemas.DM_SETTLEMENT_REPORT, report, marts.SETTLEMENT_KEY, marts.settlement_month())

    def layer(self) -> DetailLayer:
        return DetailLayer(StoredStaged(self.store, self.restaurants, self.users))

    def facts(self) -> DataFrame:
        return current_facts(self.store, self.layer())

    def settlement(self) -> DataFrame:
        return self.store.read("dm_settlement_report", schemas.DM_SETTLEMENT_REPORT)
