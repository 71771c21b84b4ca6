"""Marts: the daily restaurant settlement and the monthly courier ledger.

Facts are aggregated to one row per order before any join, so the joins run
at order grain and the final group-by gets a map-side partial aggregate.
Joins go by business keys, so the marts don't depend on how surrogate ids are
made. Sums stay exact decimals; each published figure is rounded once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.money import PROCESSING_FEE, TIP_SHARE, money, payout
from larder.operators.merge import upsert

SETTLEMENT_KEY = ["restaurant_id", "settlement_date"]
LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]
EPOCH = dt.date(1970, 1, 1)


def settlement_month() -> Column:
    return F.date_format("settlement_date", "yyyy-MM")


def ledger_month() -> Column:
    return F.format_string("%04d-%02d", "settlement_year", "settlement_month")


def order_sums(facts: DataFrame) -> DataFrame:
    """Per order: fact lines, total, bonus paid and granted."""
    return facts.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"))


def settlement_report(dim_restaurants: DataFrame, dim_orders: DataFrame, facts: DataFrame,
                      since: dt.date | None = None) -> DataFrame:
    """What each restaurant is owed per day, from CLOSED orders with at least one fact row.

    ``since`` keeps only settlement dates on or after it. The settlement date is
    the date of the order's time, which the order dimension carries.
    """
    orders = (dim_orders.where(F.col("order_status") == "CLOSED")
              .select("order_key", "restaurant_key", F.to_date("order_ts").alias("settlement_date")))
    if since is not None:
        orders = orders.where(F.col("settlement_date") >= F.lit(since))
    restaurants = dim_restaurants.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    per_order = orders.join(order_sums(facts), "order_key").join(restaurants, "restaurant_key")
    g = per_order.groupBy("restaurant_key", "restaurant_name", "settlement_date").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("total"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"))
    fee = F.col("total") * F.lit(PROCESSING_FEE)
    return g.select(
        F.col("restaurant_key").alias("restaurant_id"), "restaurant_name", "settlement_date",
        F.col("orders_count").cast("long").alias("orders_count"),
        money(F.col("total")).alias("orders_total_sum"),
        money(F.col("bonus_payment")).alias("orders_bonus_payment_sum"),
        money(F.col("bonus_grant")).alias("orders_bonus_granted_sum"),
        money(fee).alias("order_processing_fee"),
        money(F.col("total") - fee - F.col("bonus_payment")).alias("restaurant_reward_sum"))


def settlement_since_high_water(mart: DataFrame, dim_restaurants: DataFrame,
                                dim_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Settlement rows for dates on or after the mart's latest date (1970-01-01 when empty),
    merged into the mart; earlier rows stay frozen and no row is deleted."""
    latest = mart.agg(F.max("settlement_date")).first()[0] or EPOCH
    fresh = settlement_report(dim_restaurants, dim_orders, facts, since=latest)
    return upsert(mart, fresh, SETTLEMENT_KEY)


def settlement_backfill(mart: DataFrame, dim_restaurants: DataFrame, dim_orders: DataFrame,
                        facts: DataFrame, since: dt.date) -> DataFrame:
    """Recompute from ``since`` on and merge; rows the recomputation lacks stay."""
    fresh = settlement_report(dim_restaurants, dim_orders, facts, since=since)
    return upsert(mart, fresh, SETTLEMENT_KEY)


def _ledger_columns(g: DataFrame) -> DataFrame:
    """Final ledger figures from per-group exact sums:
    total, order_sum, tips, rate_sum (decimal), deliveries."""
    rate_exact = F.col("rate_sum") / F.col("deliveries")
    order_pay = payout(F.col("order_sum"), rate_exact)
    return g.select(
        "courier_id", "courier_name",
        F.col("settlement_year").cast("int").alias("settlement_year"),
        F.col("settlement_month").cast("int").alias("settlement_month"),
        F.col("orders_count").cast("long").alias("orders_count"),
        money(F.col("total")).alias("orders_total_sum"),
        (F.col("rate_sum").cast("double") / F.col("deliveries")).alias("rate_avg"),
        money(F.col("total") * F.lit(PROCESSING_FEE)).alias("order_processing_fee"),
        money(order_pay).alias("courier_order_sum"),
        money(F.col("tips")).alias("courier_tips_sum"),
        money(order_pay + F.col("tips") * F.lit(TIP_SHARE)).alias("courier_reward_sum"))


def _exact_rate(col: str = "courier_rate"):
    return F.col(col).cast("decimal(20,10)")


def courier_ledger(dim_couriers: DataFrame, dim_orders: DataFrame, facts: DataFrame,
                   dim_deliveries: DataFrame) -> DataFrame:
    """Monthly courier payout counting each order and delivery once, in the order's month.

    An order counts (any status) when it has fact rows and deliveries carrying
    its key and its courier.
    """
    orders = dim_orders.select("order_key", "courier_key",
                               F.year("order_ts").alias("settlement_year"),
                               F.month("order_ts").alias("settlement_month"))
    deliveries = (dim_deliveries.where(F.col("order_key").isNotNull())
                  .groupBy("order_key", F.col("courier_id").alias("courier_key"))
                  .agg(F.sum("order_sum").alias("order_sum"),
                       F.sum("courier_tips_sum").alias("tips"),
                       F.sum(_exact_rate()).alias("rate_sum"),
                       F.count(F.lit(1)).alias("deliveries")))
    couriers = dim_couriers.select(F.col("courier_id").alias("courier_key"), "courier_name")
    per_order = (orders.join(order_sums(facts), "order_key")
                 .join(deliveries, ["order_key", "courier_key"])
                 .join(couriers, "courier_key"))
    g = per_order.groupBy(F.col("courier_key").alias("courier_id"), "courier_name",
                          "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("total"),
        F.sum("order_sum").alias("order_sum"),
        F.sum("tips").alias("tips"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("deliveries").alias("deliveries"))
    return _ledger_columns(g)


def courier_ledger_as_written(dim_couriers: DataFrame, dim_orders: DataFrame, facts: DataFrame,
                              dim_deliveries: DataFrame) -> DataFrame:
    """The ledger as a join of month facts with all of a courier's deliveries computes it.

    For courier c and month m with fact lines F and all-time deliveries D, the
    join has |F| x |D| rows: fact sums scale by |D|, delivery sums by |F|, and
    the rating is D's mean. Both sides are aggregated first and multiplied, so
    no row pairs are formed.
    """
    orders = dim_orders.select("order_key", "courier_key",
                               F.year("order_ts").alias("settlement_year"),
                               F.month("order_ts").alias("settlement_month"))
    month_facts = (orders.join(order_sums(facts), "order_key")
                   .groupBy("courier_key", "settlement_year", "settlement_month")
                   .agg(F.count(F.lit(1)).alias("orders_count"),
                        F.sum("lines").alias("fact_rows"),
                        F.sum("total").alias("month_total")))
    all_deliveries = (dim_deliveries.groupBy(F.col("courier_id").alias("courier_key"))
                      .agg(F.count(F.lit(1)).alias("deliveries"),
                           F.sum("order_sum").alias("d_order_sum"),
                           F.sum("courier_tips_sum").alias("d_tips"),
                           F.sum(_exact_rate()).alias("d_rate_sum")))
    couriers = dim_couriers.select(F.col("courier_id").alias("courier_key"), "courier_name")
    j = month_facts.join(all_deliveries, "courier_key").join(couriers, "courier_key")
    rows = F.col("fact_rows").cast("decimal(20,0)")
    g = j.select(
        F.col("courier_key").alias("courier_id"), "courier_name", "settlement_year",
        "settlement_month", "orders_count",
        (F.col("month_total") * F.col("deliveries").cast("decimal(20,0)")).alias("total"),
        (F.col("d_order_sum") * rows).alias("order_sum"),
        (F.col("d_tips") * rows).alias("tips"),
        F.col("d_rate_sum").alias("rate_sum"), "deliveries")
    return _ledger_columns(g)
