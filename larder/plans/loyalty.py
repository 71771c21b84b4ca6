"""Loyalty accounts: the rank that each has, and the rank that its user's orders earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import json as J
from larder.functions.money import money
from larder.plans.marts import order_sums


def _newest_value(events: DataFrame, event_type: str, name: str, usable: Column) -> DataFrame:
    """Per account, the value ``name`` of its usable event with the greatest event id."""
    account = J.field(F.col("v"), "$.user_id")
    found = (events.where(F.col("event_type") == event_type).select("id", J.parse_json_text(F.col("event_value")).alias("v"))
             .where(J.is_integer(account) & usable))
    kind = "long" if name == "rank_id" else "decimal(38,10)"
    return (found.select("id", F.try_variant_get(account, "$", "long").alias("loyalty_id"), F.try_variant_get("v", f"$.{name}", kind).alias(name))
            .groupBy("loyalty_id").agg(F.max_by(name, "id").alias(name)))


def earned_rank(ranks: DataFrame, spent: Column) -> Column:
    """Id of the rank with the greatest threshold not above ``spent``, then of the greater id; null if none is.

    The tiers of a loyalty programme are few and don't grow, so they become one expression
    and no row is paired with them.
    """
    rank = F.lit(None).cast("long")
    for row in sorted(ranks.select("min_payment_threshold", "id").collect()):
        rank = F.when(spent >= F.lit(row["min_payment_threshold"]), F.lit(row["id"])).otherwise(rank)
    return rank


def loyalty_rank_review(ranks: DataFrame, accounts: DataFrame, events: DataFrame, dim_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Per loyalty account: current rank and balance, closed orders and spend of its user, and the rank that this earns.

    Rank and balance come from the account's newest event of each kind. Accounts that share
    a user each show that user's figures. ``ranks`` are the staged ones.
    """
    orders = dim_orders.where(F.col("order_status") == "CLOSED").select("order_key", "user_key")
    spend = (orders.join(order_sums(facts), "order_key").groupBy(F.col("user_key").alias("order_user_id"))
             .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("total").alias("spent")))
    rank = _newest_value(events, "user_rank", "rank_id", J.is_integer(J.field(F.col("v"), "$.rank_id")))
    balance = _newest_value(events, "user_balance", "balance", J.is_number(J.field(F.col("v"), "$.balance")))
    every = (accounts.select(F.col("id").alias("loyalty_id"), "order_user_id").join(rank, "loyalty_id", "left")
             .join(balance, "loyalty_id", "left").join(spend, "order_user_id", "left"))
    every = every.withColumn("spent", money(F.coalesce("spent", F.lit(0))))
    return every.select("loyalty_id", "order_user_id", "rank_id", F.col("balance").cast(schemas.MONEY).alias("balance"),
                        F.coalesce("orders_count", F.lit(0)).alias("orders_count"), "spent",
                        earned_rank(ranks, F.col("spent")).alias("earned_rank_id"))
