"""Every row that a warehouse refresh sets aside, with the first reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.plans import staging
from larder.plans.detail import EVENT_TYPE, DetailLayer
from larder.sources import pages

# Where records of each API resource have their key.
RECORD_KEYS = {"restaurants": "$._id", "couriers": "$._id", "deliveries": "$.delivery_id"}


def _place(row: str, position: str) -> Column:
    return F.concat_ws(":", F.col(row).cast("string"), F.col(position).cast("string"))


def records_without_key(api_pages: DataFrame) -> DataFrame:
    """Records of stored responses that can't be staged, as they have no text for a key."""
    records = pages.unwrap(api_pages)
    key = F.coalesce(*[F.when(F.col("resource") == resource, J.string_field(F.col("record"), path))
                       for resource, path in RECORD_KEYS.items()])
    return records.where(key.isNull()).select("page_id", "position")


def all_rejects(ranks: DataFrame, api_pages: DataFrame, layer: DetailLayer) -> DataFrame:
    """``table_name``, ``row_key`` and ``reason`` of every rejected rank, response, record, delivery, order and payment line.

    A row key is the row's id; of records and payment lines, that of their page or event and
    their position there.
    """
    def of(table: str, rows: DataFrame, key: Column, reason: Column = F.col("reason")) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), key.cast("string").alias("row_key"), reason.alias("reason"))

    unreadable = layer.staged.events.where((F.col("event_type") == EVENT_TYPE) & ~J.is_json_text(F.col("event_value")))
    parts = [of("stg_ranks", staging.rank_rejects(ranks), F.col("id")),
             of("api_pages", staging.page_quarantine(api_pages), F.col("page_id")),
             of("api_pages", records_without_key(api_pages), _place("page_id", "position"), F.lit("no_key")),
             of("dm_deliveries", layer.delivery_rejects, F.col("delivery_id")),
             of("dm_orders", layer.order_checks.where("reason IS NOT NULL"), F.col("order_key")),
             of("fct_product_sales", layer.fact_orphans, _place("event_id", "position")),
             of("fct_product_sales", unreadable, F.col("id"), F.lit("bad_json"))]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every
