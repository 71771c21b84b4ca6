"""Streaming jobs: each reads the raw feed tables of a folder as streams, consumes what is
there, and returns the table that the stream keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import schemas
from larder.operators.store import TableStore
from larder.session import run_dir
from larder.streaming import upserts


def _consume(spark: SparkSession, source_dir: str, feed: str, handler) -> TableStore:
    root = run_dir(spark, f"stream-{feed}")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    store = TableStore(spark, f"{root}/warehouse")
    upserts.run_available(upserts.feed_stream(spark, source_dir, feed), f"{root}/checkpoint", handler(store))
    return store


def stream_outbox_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return _consume(spark, source_dir, "bonus_outbox", upserts.events_upsert).read("stg_events", schemas.STG_EVENTS)


def stream_order_docs_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _consume(spark, source_dir, "order_docs", lambda s: upserts.documents_upsert(s, "stg_orders", schemas.ORDER_DOCS))
    return store.read("stg_orders", schemas.STG_DOCUMENT)


def stream_delivery_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _consume(spark, source_dir, "api_pages", upserts.deliveries_upsert)
    return upserts.staged_records(store, "deliveries", "delivery_id", "delivery_data")


def stream_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = upserts.SalesStream(spark, source_dir, run_dir(spark, "stream-sales"))
    sales.run()
    return sales.facts()


def stream_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = upserts.SalesStream(spark, source_dir, run_dir(spark, "stream-settlement"), settle=True)
    sales.run()
    return sales.settlement()
