"""Detail layer: staged envelopes to dimensions and the sales fact.

``DetailLayer`` builds every dimension, the fact and their reject outputs from
a set of staged tables, lazily and once each, so a plan that needs several of
them shares the same subplans. Surrogate ids come from an ``IdSource``: by
default a hash of the business key (stateless and stable); a stored warehouse
passes its current dimensions so known keys keep their ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import json as J
from larder.functions.money import money
from larder.functions.times import (cut_to_second, parse_fraction_text, parse_iso_wall_clock,
                                    parse_second_text, time_of_day)
from larder.operators.merge import hash_ids, last_write_wins
from larder.operators.quality import count_by_reason, first_failure

# End of validity written on every current dimension row.
VALID_FOREVER = dt.datetime(2099, 12, 31)
FINAL_STATUSES = ("CLOSED", "CANCELLED")
ORDER_REJECT_REASONS = ("no_status", "no_restaurant", "no_timestamp", "no_user", "no_courier")
DELIVERY_REJECT_REASONS = ("no_courier", "bad_sum", "bad_tip", "bad_rate")
LINE_REJECT_REASONS = ("no_product", "no_order", "bad_value")
EVENT_TYPE = "bonus_transaction"

# (rows, business key column, dimension name) -> rows with an ``id`` column
IdSource = Callable[[DataFrame, str, str], DataFrame]


def hashed(df: DataFrame, key: str, _dim: str) -> DataFrame:
    return hash_ids(df, key)


def _forever():
    return F.lit(VALID_FOREVER).cast("timestamp_ntz")


@dataclass(frozen=True)
class Staged:
    """The staged tables the detail layer reads."""

    users: DataFrame          # object_id, object_value, update_ts
    restaurants: DataFrame    # object_id, object_value, update_ts
    orders: DataFrame         # object_id, object_value, update_ts
    events: DataFrame         # id, event_ts, event_type, event_value
    couriers: DataFrame       # courier_id, courier_data, update_ts
    deliveries: DataFrame     # delivery_id, delivery_data, update_ts


def stored_order_fields(orders: DataFrame) -> DataFrame:
    """The order columns that the detail layer reads, from staged JSON texts."""
    doc = F.from_json("object_value", schemas.ORDER_DOC_JSON)
    return orders.select("object_id", doc.alias("d")).select(
        "object_id", F.coalesce("d._id", "object_id").alias("order_key"), "d.final_status", "d.date",
        F.col("d.restaurant.id").alias("restaurant_key"), F.col("d.user.id").alias("user_key"))


class DetailLayer:
    def __init__(self, staged: Staged, ids: IdSource = hashed, require_courier: bool = True,
                 orders_to_check: DataFrame | None = None, events_to_read: DataFrame | None = None):
        """``orders_to_check`` (object_id) limits which staged orders the order checks
        see; ``events_to_read`` replaces the staged events the fact reads. Every
        dimension is still built from all staged rows."""
        self.staged = staged
        self.ids = ids
        self.require_courier = require_courier
        self.orders_to_check = orders_to_check
        self.events_to_read = events_to_read

    # --- users, restaurants, products -----------------------------------------

    @cached_property
    def dim_users(self) -> DataFrame:
        s = self.staged.users
        doc = F.from_json("object_value", schemas.USER_DOC_JSON)
        rows = s.select(doc.alias("d"), "object_id").select(
            F.coalesce("d._id", "object_id").alias("user_id"),
            F.coalesce("d.name", F.lit("")).alias("user_name"),
            F.coalesce("d.login", F.lit("")).alias("user_login"))
        return self.ids(rows, "user_id", "dm_users").select(*schemas.columns(schemas.DM_USERS))

    @cached_property
    def _restaurant_docs(self) -> DataFrame:
        doc = F.from_json("object_value", schemas.RESTAURANT_DOC_JSON,
                          {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
        return self.staged.restaurants.select("object_id", "update_ts", doc.alias("d"))

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        rows = self._restaurant_docs.select(
            F.coalesce("d._id", "object_id").alias("restaurant_id"),
            F.coalesce("d.name", F.lit("")).alias("restaurant_name"),
            F.col("d.update_ts").alias("active_from"),
            _forever().alias("active_to"))
        return self.ids(rows, "restaurant_id", "dm_restaurants").select(
            *schemas.columns(schemas.DM_RESTAURANTS))

    @cached_property
    def _menu_lines(self) -> DataFrame:
        """Menu items of restaurants that have a non-empty key, a dimension row and a menu."""
        docs = self._restaurant_docs.where((F.length("d._id") > 0) & (F.size("d.menu") > 0))
        restaurants = self.dim_restaurants.select(
            F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key"))
        items = docs.select("object_id", "update_ts", F.col("d._id").alias("restaurant_key"),
                            F.posexplode("d.menu").alias("position", "item"))
        return items.join(restaurants, "restaurant_key")

    @cached_property
    def dim_products(self) -> DataFrame:
        lines = self._menu_lines.select(
            "object_id", "position", "restaurant_id", "restaurant_key",
            F.coalesce("item._id", F.lit("")).alias("product_id"),
            F.coalesce("item.name", F.lit("")).alias("product_name"),
            money(F.coalesce(F.col("item.price").cast("long"), F.lit(0))).alias("product_price"),
            F.col("update_ts").alias("active_from"),
            _forever().alias("active_to"))
        owned = last_write_wins(lines, "product_id",
                                [F.col("object_id").desc(), F.col("position").desc()])
        return self.ids(owned, "product_id", "dm_products").select(
            *schemas.columns(schemas.DM_PRODUCTS))

    @cached_property
    def shared_menu_products(self) -> DataFrame:
        """Product ids in the current menus of two or more restaurants, and their owner."""
        docs = self._restaurant_docs.select(
            F.coalesce("d._id", "object_id").alias("restaurant"),
            F.explode("d.menu").alias("item"))
        listed = docs.select(F.coalesce("item._id", F.lit("")).alias("product_id"), "restaurant")
        return (listed.groupBy("product_id")
                .agg(F.count_distinct("restaurant").alias("restaurants"),
                     F.max("restaurant").alias("kept_restaurant"))
                .where(F.col("restaurants") >= 2))

    # --- orders and time ------------------------------------------------------

    @cached_property
    def order_docs(self) -> DataFrame:
        """What the time and order dimensions read of every staged order."""
        status = F.upper(F.coalesce("final_status", F.lit(""))).alias("order_status")
        # Staged straight from the feeds, these columns need no detour through JSON.
        fields = getattr(self.staged, "order_fields", None)
        fields = stored_order_fields(self.staged.orders) if fields is None else fields
        return fields.select(
            "object_id", "order_key", status, "date", "restaurant_key", "user_key")

    @cached_property
    def final_orders(self) -> DataFrame:
        """Staged orders that are closed or cancelled and have a readable time ``ts``."""
        final = self.order_docs.where(F.col("order_status").isin(*FINAL_STATUSES)
                                      & (F.length("date") > 0))
        return final.withColumn("ts", parse_iso_wall_clock(F.col("date"))).where("ts IS NOT NULL")

    @cached_property
    def dim_timestamps(self) -> DataFrame:
        rows = self.final_orders.select("ts").distinct().select(
            "ts", F.year("ts").alias("year"), F.month("ts").alias("month"),
            F.dayofmonth("ts").alias("day"), time_of_day(F.col("ts")).alias("time"),
            F.to_date("ts").alias("date"))
        return self.ids(rows, "ts", "dm_timestamps").select(*schemas.columns(schemas.DM_TIMESTAMPS))

    # --- couriers and deliveries ----------------------------------------------

    @cached_property
    def dim_couriers(self) -> DataFrame:
        rec = F.try_parse_json("courier_data")
        rows = self.staged.couriers.select(rec.alias("r")).select(
            F.coalesce(F.try_variant_get("r", "$._id", "string"), F.lit("")).alias("courier_id"),
            F.coalesce(F.try_variant_get("r", "$.name", "string"), F.lit("")).alias("courier_name"))
        return self.ids(rows, "courier_id", "dm_couriers").select(*schemas.columns(schemas.DM_COURIERS))

    @cached_property
    def _delivery_checks(self) -> DataFrame:
        r = F.col("r")
        courier = J.string_field(r, "$.courier_id")
        rules = [
            ("no_courier", F.coalesce(F.length(courier) == 0, F.lit(True))),
            ("bad_sum", ~J.is_number(J.field(r, "$.sum"))),
            ("bad_tip", ~J.is_number(J.field(r, "$.tip_sum"))),
            ("bad_rate", ~J.is_number(J.field(r, "$.rate"))),
        ]
        return (self.staged.deliveries
                .select("delivery_id", J.once(F.try_parse_json("delivery_data")).alias("r"))
                .withColumn("reason", first_failure(rules)))

    @cached_property
    def dim_deliveries(self) -> DataFrame:
        r = F.col("r")
        ok = self._delivery_checks.where(F.col("reason").isNull())
        return ok.select(
            "delivery_id",
            J.string_field(r, "$.courier_id").alias("courier_id"),
            money(J.number_field(r, "$.sum", "decimal(38,10)")).alias("order_sum"),
            money(J.number_field(r, "$.tip_sum", "decimal(38,10)")).alias("courier_tips_sum"),
            J.number_field(r, "$.rate", "double").alias("courier_rate"),
            F.try_variant_get(r, "$.order_id", "string").alias("order_key"),
            parse_fraction_text(F.try_variant_get(r, "$.order_ts", "string")).alias("order_ts"))

    @cached_property
    def delivery_rejects(self) -> DataFrame:
        return self._delivery_checks.where(F.col("reason").isNotNull()).select("delivery_id", "reason")

    @cached_property
    def order_courier_resolution(self) -> DataFrame:
        """Per order key, the delivery with the greatest id, its courier, and the delivery count."""
        d = self.dim_deliveries.where(F.col("order_key").isNotNull())
        best = F.max(F.struct("delivery_id", "courier_id"))
        return (d.groupBy("order_key")
                .agg(best.alias("b"), F.count(F.lit(1)).alias("deliveries"))
                .select("order_key", F.col("b.delivery_id").alias("delivery_id"),
                        F.col("b.courier_id").alias("courier_key"), "deliveries"))

    # --- order dimension --------------------------------------------------------

    @cached_property
    def order_checks(self) -> DataFrame:
        o = self.order_docs
        if self.orders_to_check is not None:
            o = o.join(self.orders_to_check.select("object_id"), "object_id", "left_semi")
        o = o.withColumn("order_ts", parse_second_text(F.col("date")))
        restaurants = self.dim_restaurants.select(
            F.col("restaurant_id").alias("restaurant_key"), F.col("id").alias("restaurant_id"))
        users = self.dim_users.select(F.col("user_id").alias("user_key"), F.col("id").alias("user_id"))
        couriers = self.dim_couriers.select(F.col("courier_id").alias("courier_key"),
                                            F.col("id").alias("courier_id"))
        resolved = (self.order_courier_resolution.select("order_key", "courier_key")
                    .join(couriers, "courier_key"))
        joined = (self._with_timestamp_id(o).join(restaurants, "restaurant_key", "left")
                  .join(users, "user_key", "left")
                  .join(resolved, "order_key", "left"))
        rules = [
            ("no_status", ~F.col("order_status").isin(*FINAL_STATUSES)),
            ("no_restaurant", F.col("restaurant_id").isNull()),
            ("no_timestamp", F.col("timestamp_id").isNull()),
            ("no_user", F.col("user_id").isNull()),
        ]
        if self.require_courier:
            rules.append(("no_courier", F.col("courier_id").isNull()))
        return joined.withColumn("reason", first_failure(rules))

    def _with_timestamp_id(self, orders: DataFrame) -> DataFrame:
        """The time dimension has every valid time of a final order. Hashed ids therefore need
        no look-up in it, which would scan all orders once more."""
        if self.ids is hashed:
            return orders.withColumn("timestamp_id", F.when(F.col("order_ts").isNotNull(), F.xxhash64("order_ts")))
        times = self.dim_timestamps.select(F.col("ts").alias("order_ts"), F.col("id").alias("timestamp_id"))
        return orders.join(times, "order_ts", "left")

    @cached_property
    def dim_orders(self) -> DataFrame:
        loaded = self.order_checks.where(F.col("reason").isNull()).select(
            "order_key", "order_status", "restaurant_key", "order_ts", "user_key", "courier_key",
            "restaurant_id", "timestamp_id", "user_id", "courier_id")
        return self.ids(loaded, "order_key", "dm_orders").select(*schemas.columns(schemas.DM_ORDERS))

    @cached_property
    def order_rejects(self) -> DataFrame:
        return count_by_reason(self.order_checks.where(F.col("reason").isNotNull()),
                               ORDER_REJECT_REASONS, "orders")

    # --- sales fact -------------------------------------------------------------

    @cached_property
    def payment_lines(self) -> DataFrame:
        """Every payment line of parseable bonus transactions, checked, with its first failure."""
        typed = typed_payment_lines(self.staged.events if self.events_to_read is None else self.events_to_read)
        products = self.dim_products.select(F.col("product_id").alias("product_key"),
                                            F.col("id").alias("product_id"))
        orders = self.dim_orders.select("order_key", F.col("id").alias("order_id"))
        joined = typed.join(products, "product_key", "left").join(orders, "order_key", "left")
        rules = [
            ("no_product", F.col("product_id").isNull()),
            ("no_order", F.col("order_id").isNull()),
            ("bad_value", F.col("price_raw").isNull() | F.col("count").isNull()),
        ]
        return joined.withColumn("reason", first_failure(rules))

    @cached_property
    def kept_lines(self) -> DataFrame:
        return self.payment_lines.where(F.col("reason").isNull())

    @cached_property
    def winning_lines(self) -> DataFrame:
        """Per (product, order), the kept line with the greatest event id, then the later position."""
        return last_write_wins(self.kept_lines, ["product_key", "order_key"],
                               [F.col("event_id").desc(), F.col("position").desc()])

    @cached_property
    def fact_product_sales(self) -> DataFrame:
        return fact_columns(self.winning_lines)

    @cached_property
    def fact_orphans(self) -> DataFrame:
        return (self.payment_lines.where(F.col("reason").isNotNull())
                .select("event_id", "position", "order_key", "product_key", "reason"))

    @cached_property
    def fact_line_conflicts(self) -> DataFrame:
        best = F.max(F.struct("event_id", "position"))
        return (self.kept_lines.groupBy("product_key", "order_key")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("event_id").alias("events"),
                     best.alias("w"))
                .where(F.col("lines") > 1)
                .select("product_key", "order_key", "lines", "events",
                        F.col("w.event_id").alias("winning_event_id"),
                        F.col("w.position").alias("winning_position")))

    # --- reconciliation -----------------------------------------------------------

    @cached_property
    def delivery_reconciliation(self) -> DataFrame:
        """Deliveries that do not reconcile with staged orders, couriers or loaded orders."""
        d = self.dim_deliveries.select("delivery_id", "order_key", "courier_id")
        staged = self.staged.orders.select(F.col("object_id").alias("order_key"),
                                           F.lit(True).alias("staged"))
        couriers = self.dim_couriers.select("courier_id", F.lit(True).alias("known_courier"))
        loaded = self.dim_orders.select("order_key", F.col("courier_key").alias("loaded_courier"),
                                        F.lit(True).alias("loaded"))
        j = (d.join(staged, "order_key", "left").join(couriers, "courier_id", "left")
             .join(loaded, "order_key", "left"))
        rules = [
            ("unknown_order", F.col("order_key").isNull() | F.col("staged").isNull()),
            ("unknown_courier", F.col("known_courier").isNull()),
            ("order_not_loaded", F.col("loaded").isNull()),
            ("other_courier", ~F.col("loaded_courier").eqNullSafe(F.col("courier_id"))),
        ]
        return (j.withColumn("problem", first_failure(rules)).where(F.col("problem").isNotNull())
                .select("delivery_id", "order_key", "courier_id", "problem"))


def typed_payment_lines(events: DataFrame) -> DataFrame:
    """The payment lines of all bonus transactions that are valid JSON; values of another type are null."""
    ev = (events.where(F.col("event_type") == EVENT_TYPE)
          .select(F.col("id").alias("event_id"), J.once(J.parse_json_text(F.col("event_value"))).alias("v"))
          .where(F.col("v").isNotNull()))
    lines = ev.select("event_id", F.try_variant_get("v", "$.order_id", "string").alias("order_key"),
                      F.posexplode(J.array_field(F.col("v"), "$.product_payments")).alias("position", "line"))
    line = F.col("line")
    return lines.select(
        "event_id", F.col("position").cast("int").alias("position"), "order_key",
        F.try_variant_get(line, "$.product_id", "string").alias("product_key"),
        J.number_field(line, "$.price", "decimal(38,10)").alias("price_raw"),
        F.when(J.is_integer(J.field(line, "$.quantity")), F.try_variant_get(line, "$.quantity", "int")).alias("count"),
        F.try_variant_get(line, "$.bonus_payment", "decimal(38,10)").alias("bonus_payment_raw"),
        F.try_variant_get(line, "$.bonus_grant", "decimal(38,10)").alias("bonus_grant_raw"))


def fact_columns(lines: DataFrame) -> DataFrame:
    """Typed fact rows from checked payment lines: money rounded to cents, total = count x price."""
    price = money(F.col("price_raw"))
    zero = F.lit(Decimal("0.00")).cast(schemas.MONEY)
    return lines.select(
        "product_key", "order_key", "product_id", "order_id", "count",
        price.alias("price"),
        money(F.col("count").cast("decimal(10,0)") * price).alias("total_sum"),
        F.coalesce(money(F.col("bonus_payment_raw")), zero).alias("bonus_payment"),
        F.coalesce(money(F.col("bonus_grant_raw")), zero).alias("bonus_grant"),
        "event_id")
