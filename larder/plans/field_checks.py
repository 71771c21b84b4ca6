"""What is wrong with staged rows before later layers default or reject them: fields and references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.plans.detail import EVENT_TYPE

TEXT, KEY, NUMBER, MONEY, INTEGER, LIST = "text", "key", "number", "money", "integer", "list"
KEY_CHARACTERS = 255

# Fields of each source, by the JSON type that later layers expect. Money must fit
# decimal(14,2), and keys the 255 characters of their column.
FIELDS = {
    "users": {"_id": TEXT, "name": TEXT, "login": TEXT},
    "restaurants": {"_id": TEXT, "name": TEXT, "menu": LIST},
    "menu_items": {"_id": TEXT, "name": TEXT, "price": MONEY},
    "orders": {"_id": TEXT, "final_status": TEXT, "date": TEXT, "restaurant.id": TEXT, "user.id": TEXT},
    "couriers": {"_id": KEY, "name": TEXT},
    "deliveries": {"delivery_id": KEY, "courier_id": TEXT, "order_id": TEXT, "order_ts": TEXT, "sum": MONEY, "tip_sum": MONEY,
                   "rate": NUMBER},
    "payments": {"product_id": TEXT, "price": MONEY, "quantity": INTEGER, "bonus_payment": MONEY, "bonus_grant": MONEY},
}


def _documents(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.try_parse_json(column).alias("v"))


def _elements(rows: DataFrame, path: str) -> DataFrame:
    return rows.select(F.explode(J.array_field(F.col("v"), path)).alias("v"))


def payments(events: DataFrame) -> DataFrame:
    """The payload ``v`` of every bonus transaction that is valid JSON."""
    return (events.where(F.col("event_type") == EVENT_TYPE).select(J.parse_json_text(F.col("event_value")).alias("v"))
            .where(F.col("v").isNotNull()))


def _findings(path: str, kind: str) -> dict[str, Column]:
    """Whether the field of a row is missing, of another type than ``kind``, or too large for its column."""
    value = J.field(F.col("v"), f"$.{path}")
    present = F.coalesce(J.kind(value) != "VOID", F.lit(False))
    fits = {LIST: J.as_array(value).isNotNull(), INTEGER: J.is_integer(value)}.get(
        kind, J.is_number(value) if kind in (NUMBER, MONEY) else J.is_string(value))
    large = {KEY: F.length(F.try_variant_get(value, "$", "string")) > KEY_CHARACTERS,
             MONEY: F.try_variant_get(value, "$", "decimal(14,2)").isNull()}.get(kind, F.lit(False))
    return {"missing": ~present, "mistyped": present & ~fits, "too_large": present & fits & large}


def check_rows(staged) -> DataFrame:
    """How many values of each field are missing, mistyped or too large, over all staged rows.

    One row per ``source`` and ``field``, also without findings; ``rows`` counts the staged
    rows, or the elements of lists, that should have the field. A field whose parent is
    missing is missing; an empty text is not. Each source is scanned once.
    """
    restaurants = _documents(staged.restaurants, "object_value")
    sources = {
        "users": _documents(staged.users, "object_value"), "restaurants": restaurants,
        "menu_items": _elements(restaurants, "$.menu"), "orders": _documents(staged.orders, "object_value"),
        "couriers": _documents(staged.couriers, "courier_data"), "deliveries": _documents(staged.deliveries, "delivery_data"),
        "payments": _elements(payments(staged.events), "$.product_payments"),
    }
    found = None
    for source, fields in FIELDS.items():
        counts = [F.count_if(condition).alias(f"{name} {field}")
                  for field, kind in fields.items() for name, condition in _findings(field, kind).items()]
        by_field = F.array(*[F.struct(F.lit(source).alias("source"), F.lit(field).alias("field"), F.col("rows"),
                                      *[F.col(f"`{name} {field}`").alias(name) for name in ("missing", "mistyped", "too_large")])
                             for field in fields])
        rows = sources[source].agg(F.count(F.lit(1)).alias("rows"), *counts).select(F.inline(by_field))
        found = rows if found is None else found.union(rows)
    return found


def check_foreign_key(staged) -> DataFrame:
    """Every key that staged rows refer to and no staged row has, with the number of references to it.

    References of all nine relations are gathered, counted and looked up together, in one
    join with the keys that exist. Keys are compared exactly. References that are absent,
    null, empty or of another JSON type are not listed (``check_rows`` counts those).
    """
    def texts(path: str) -> Column:
        return F.array(J.string_field(F.col("v"), path))

    def of_elements(path: str, key: str) -> Column:
        return F.transform(J.array_field(F.col("v"), path), lambda item: J.string_field(item, key))

    def references(rows: DataFrame, **relations: tuple[str, Column]) -> DataFrame:
        def named(relation: str, parent: str, keys: Column) -> Column:
            return F.transform(keys, lambda k: F.struct(
                F.lit(relation).alias("relation"), F.lit(parent).alias("parent"), k.alias("missing_key")))

        every = F.concat(*[named(relation, *about) for relation, about in relations.items()])
        return rows.select(F.inline(every)).where("missing_key != ''")

    account = J.field(F.col("v"), "$.user_id")
    none = F.array().cast("array<string>")
    made = [
        references(_documents(staged.orders, "object_value"), order_restaurant=("restaurants", texts("$.restaurant.id")),
                   order_user=("users", texts("$.user.id")),
                   order_product=("products", F.coalesce(of_elements("$.order_items", "$.id"), none))),
        references(_documents(staged.deliveries, "delivery_data"), delivery_order=("orders", texts("$.order_id")),
                   delivery_courier=("couriers", texts("$.courier_id"))),
        references(staged.bonus_users, loyalty_user=("users", F.array("order_user_id"))),
        references(payments(staged.events), payment_order=("orders", texts("$.order_id")),
                   payment_account=("accounts", F.array(F.when(J.is_integer(account), F.try_variant_get(account, "$", "long").cast("string")))),
                   payment_product=("products", F.coalesce(of_elements("$.product_payments", "$.product_id"), none))),
    ]
    counted = made[0].union(made[1]).union(made[2]).union(made[3]).groupBy("parent", "relation", "missing_key").agg(
        F.count(F.lit(1)).alias("rows"))
    keys = {"restaurants": staged.restaurants.select("object_id"), "users": staged.users.select("object_id"),
            "orders": staged.orders.select("object_id"), "couriers": staged.couriers.select("courier_id"),
            "accounts": staged.bonus_users.select(F.col("id").cast("string")),
            "products": _elements(_documents(staged.restaurants, "object_value"), "$.menu").select(J.string_field(F.col("v"), "$._id"))}
    known = None
    for parent, rows in keys.items():
        rows = rows.toDF("missing_key").select(F.lit(parent).alias("parent"), "missing_key")
        known = rows if known is None else known.union(rows)
    return counted.join(known, ["parent", "missing_key"], "left_anti").select("relation", "missing_key", "rows")
