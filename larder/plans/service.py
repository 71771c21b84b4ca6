"""How well deliveries are served and fetched: restaurants by month, and days still to be fetched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.times import parse_fraction_text
from larder.plans import staging
from larder.plans.detail import DetailLayer
from larder.sources import pages

MONTH = ["restaurant_id", "year", "month"]


def restaurant_scorecard(detail: DetailLayer) -> DataFrame:
    """Per restaurant and month: orders closed and cancelled, delivery times and ratings.

    Times are whole seconds from order to delivery; ``median_seconds`` and ``p90_seconds`` are
    values that occur. Every delivery of a closed order counts, also where an order has
    several; those without readable times, or without a number as rating, count for neither.
    """
    orders = detail.final_orders.select("order_key", "order_status", F.col("restaurant_key").alias("restaurant_id"),
                                        F.year("ts").alias("year"), F.month("ts").alias("month"))
    counts = orders.groupBy(*MONTH).agg(F.count_if(F.col("order_status") == "CLOSED").alias("orders_closed"),
                                        F.count_if(F.col("order_status") == "CANCELLED").alias("orders_cancelled"))
    r = F.col("r")
    took = (parse_fraction_text(J.string_field(r, "$.delivery_ts")) - parse_fraction_text(J.string_field(r, "$.order_ts")))
    deliveries = detail.staged.deliveries.select(F.try_parse_json("delivery_data").alias("r")).select(
        J.string_field(r, "$.order_id").alias("order_key"), took.cast("interval second").cast("long").alias("seconds"),
        J.number_field(r, "$.rate", "double").alias("rate"))
    served = (orders.where(F.col("order_status") == "CLOSED").join(deliveries, "order_key").groupBy(*MONTH)
              .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("median_seconds"),
                   F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("p90_seconds"),
                   F.avg("rate").alias("rate_avg")))
    names = detail.dim_restaurants.select("restaurant_id", "restaurant_name")
    return (counts.join(names, "restaurant_id").join(served, MONTH, "left")
            .select("restaurant_id", "restaurant_name", "year", "month", "orders_closed", "orders_cancelled",
                    "median_seconds", "p90_seconds", "rate_avg"))


def delivery_backfill_plan(api_pages: DataFrame, detail: DetailLayer, first: dt.date, last: dt.date) -> DataFrame:
    """Restaurant-days from ``first`` to ``last`` whose deliveries were never, or only partly, fetched.

    ``next_offset`` is where to resume, and ``waiting_orders`` how many closed orders of that
    day have no delivery yet.
    """
    every_day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    wanted = (staging.stage_api_restaurants(api_pages).select("restaurant_id", every_day)
              .withColumn("window_from", F.col("day").cast("timestamp_ntz")))
    gaps = (wanted.join(pages.window_progress(api_pages), pages.WINDOW, "left")
            .where(~F.coalesce("complete", F.lit(False))))
    delivered = detail.staged.deliveries.select(
        J.string_field(F.try_parse_json("delivery_data"), "$.order_id").alias("object_id"))
    waiting = (detail.final_orders.where(F.col("order_status") == "CLOSED")
               .select("object_id", F.col("restaurant_key").alias("restaurant_id"), F.to_date("ts").alias("day"))
               .join(delivered, "object_id", "left_anti")
               .groupBy("restaurant_id", "day").agg(F.count(F.lit(1)).alias("waiting_orders")))
    return gaps.join(waiting, ["restaurant_id", "day"], "left").select(
        "restaurant_id", "day", F.coalesce("next_offset", F.lit(0)).cast("int").alias("next_offset"),
        F.coalesce("waiting_orders", F.lit(0)).cast("long").alias("waiting_orders"))
