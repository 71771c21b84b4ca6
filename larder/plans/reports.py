"""Operational reports over the feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.json import string_field
from larder.plans import staging
from larder.sources import pages


def deliveries_per_restaurant(api_pages: DataFrame) -> DataFrame:
    """Per restaurant of the API's restaurant resource: windows fetched successfully and
    distinct deliveries the windows' pages return (0 when none)."""
    restaurants = staging.stage_api_restaurants(api_pages).select("restaurant_id").distinct()
    windows = (pages.parsed_pages(api_pages, "deliveries")
               .groupBy("restaurant_id").agg(F.count_distinct("window_from").alias("windows")))
    read = pages.read_paged_per_key(api_pages)
    deliveries = (read.where(F.col("delivery_id").isNotNull()).groupBy("restaurant_id")
                  .agg(F.count_distinct("delivery_id").alias("deliveries")))
    return (restaurants.join(windows, "restaurant_id", "left").join(deliveries, "restaurant_id", "left")
            .select("restaurant_id",
                    F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries")))


def late_orders_unsettled(detail, feeds) -> DataFrame:
    """Closed orders with sales that an incremental settlement run continuously would
    miss: when the order became complete in the warehouse (its first closed version,
    its first payment and the first fetch of its delivery had all arrived), a later day
    had already been settled, so the high-water rule never revisits its day. Later
    versions, corrected payments and repeated fetches don't make an order late.

    The per-day table has one row per calendar day, so the suffix minimum over
    days is a window over a small, bounded table.
    """
    orders = detail.dim_orders.where(F.col("order_status") == "CLOSED").select(
        "order_key", "restaurant_key", F.to_date("order_ts").alias("settlement_date"))
    order_seen = (feeds.order_docs.where(F.upper("final_status") == "CLOSED")
                  .groupBy(F.col("_id").alias("order_key")).agg(F.min("update_ts").alias("order_seen")))
    events = feeds.bonus_outbox.select(F.col("id").alias("event_id"), "event_ts")
    paid_seen = (detail.kept_lines.select("order_key", "event_id").join(events, "event_id")
                 .groupBy("order_key").agg(F.min("event_ts").alias("paid_seen")))
    fetched = (pages.unwrap(feeds.api_pages, "deliveries")
               .groupBy(string_field(F.col("record"), "$.delivery_id").alias("delivery_id"))
               .agg(F.min("fetched_at").alias("delivered_seen")))
    delivered_seen = (detail.order_courier_resolution.select("order_key", "delivery_id")
                      .join(fetched, "delivery_id").select("order_key", "delivered_seen"))
    complete = (orders.join(order_seen, "order_key").join(paid_seen, "order_key")
                .join(delivered_seen, "order_key", "left")
                .withColumn("arrived_at", F.greatest("order_seen", "paid_seen", "delivered_seen")))
    days = complete.groupBy("settlement_date").agg(F.min("arrived_at").alias("first_settled"))
    later = Window.orderBy("settlement_date").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("later_day_settled_at", F.min("first_settled").over(later))
    return (complete.join(days.select("settlement_date", "later_day_settled_at"), "settlement_date")
            .where(F.col("arrived_at") > F.col("later_day_settled_at"))
            .select("order_key", F.col("restaurant_key").alias("restaurant_id"), "settlement_date",
                    "arrived_at", "later_day_settled_at"))
