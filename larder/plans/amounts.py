"""Comparisons of what orders, menus, the sales fact, deliveries and the marts say about money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import money
from larder.operators.merge import last_write_wins
from larder.plans.detail import DetailLayer
from larder.plans.marts import SETTLEMENT_KEY
from larder.plans.menus import menu_versions
from larder.schemas import MONEY


def closed_orders(dim_orders: DataFrame) -> DataFrame:
    return dim_orders.where(F.col("order_status") == "CLOSED").select("order_key", "restaurant_key", "order_ts")


def order_amount_reconciliation(detail: DetailLayer, order_docs: DataFrame) -> DataFrame:
    """Closed orders whose amount is missing or different in one of three places.

    ``document_sum`` is the cost in the newest order document, ``sales_sum`` what the sales
    fact pays the restaurant for, ``delivery_sum`` what the courier's delivery says. An order
    without a ``sales_sum`` is in no settlement. Costs too large for the column count as missing.
    """
    documents = (order_docs.groupBy(F.col("_id").alias("order_key"))
                 .agg(F.max_by("cost", "update_ts").try_cast(MONEY).alias("document_sum")))
    sales = detail.fact_product_sales.groupBy("order_key").agg(money(F.sum("total_sum")).alias("sales_sum"))
    # The delivery with the greatest id also names the order's courier.
    deliveries = (detail.dim_deliveries.where(F.col("order_key").isNotNull()).groupBy("order_key")
                  .agg(F.max_by("order_sum", "delivery_id").alias("delivery_sum")))
    agree = (F.col("document_sum") == F.col("sales_sum")) & (F.col("sales_sum") == F.col("delivery_sum"))
    return (closed_orders(detail.dim_orders).join(documents, "order_key", "left").join(sales, "order_key", "left")
            .join(deliveries, "order_key", "left").where(~F.coalesce(agree, F.lit(False)))
            .select("order_key", "restaurant_key", "order_ts", "document_sum", "sales_sum", "delivery_sum"))


def menu_price_deviations(dim_orders: DataFrame, facts: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Products of closed orders that were charged at another price than the menu then in force had.

    The menu in force is the restaurant's own newest one at the time of the order. ``menu_price``
    and ``overcharge`` are null where there was none, or where it had no price for the product.
    """
    menus = menu_versions(restaurant_docs)
    prices = last_write_wins(
        menus.select("restaurant_key", "update_ts", F.posexplode("menu").alias("position", "item"))
        .select("restaurant_key", "update_ts", "position", F.coalesce("item._id", F.lit("")).alias("product_key"),
                F.col("item.price").try_cast(MONEY).alias("menu_price")),
        ["restaurant_key", "update_ts", "product_key"], [F.desc("position")]).drop("position")
    periods = menus.select(F.col("restaurant_key").alias("menu_of"), "update_ts", "next_ts")
    in_force = ((F.col("restaurant_key") == F.col("menu_of")) & (F.col("order_ts") >= F.col("update_ts"))
                & (F.col("next_ts").isNull() | (F.col("order_ts") < F.col("next_ts"))))
    sold = facts.select("product_key", "order_key", "count", F.col("price").alias("charged_price"))
    lines = (closed_orders(dim_orders).join(periods, in_force, "left").join(sold, "order_key")
             .join(prices, ["restaurant_key", "update_ts", "product_key"], "left"))
    difference = F.col("charged_price") - F.col("menu_price")
    return (lines.where(F.col("menu_price").isNull() | (difference != 0))
            .select("product_key", "order_key", "restaurant_key", "order_ts", "count", "charged_price", "menu_price",
                    money(difference * F.col("count").cast("decimal(10,0)")).alias("overcharge")))


def monthly_margin(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """What stays each month: fees from restaurants and tips received, less what couriers are paid.

    A month that only one of the marts has counts 0 in the other. The ledger's own fee is a
    view of the same fees by courier and is not added.
    """
    fees = settlement.select(F.year("settlement_date").alias("settlement_year"), F.month("settlement_date").alias("settlement_month"),
                             F.col("order_processing_fee").alias("restaurant_fees"))
    paid = ledger.select("settlement_year", "settlement_month", F.col("courier_tips_sum").alias("tips_received"),
                         F.col("courier_reward_sum").alias("courier_payouts"))
    sums = ["restaurant_fees", "tips_received", "courier_payouts"]
    months = (fees.unionByName(paid, allowMissingColumns=True).groupBy("settlement_year", "settlement_month")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in sums]))
    margin = F.col("restaurant_fees") + F.col("tips_received") - F.col("courier_payouts")
    return months.withColumn("margin", margin.cast("decimal(18,2)"))


def settlement_adjustments(settled: DataFrame, due: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """What restaurants are still owed (or, below zero, were overpaid) for days settled too early.

    ``settled`` is the mart as it was paid out, ``due`` the settlement over all rows. A day that
    one of them lacks counts 0 there, and days without a difference have no row.
    """
    rows = (settled.select(*SETTLEMENT_KEY, F.col("restaurant_reward_sum").alias("settled_sum"))
            .unionByName(due.select(*SETTLEMENT_KEY, F.col("restaurant_reward_sum").alias("due_sum")), allowMissingColumns=True))
    days = rows.groupBy(*SETTLEMENT_KEY).agg(*[money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("settled_sum", "due_sum")])
    return (days.where(F.col("settled_sum") != F.col("due_sum"))
            .join(dim_restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id", "left")
            .select("restaurant_id", "restaurant_name", "settlement_date", "settled_sum", "due_sum",
                    money(F.col("due_sum") - F.col("settled_sum")).alias("adjustment")))
