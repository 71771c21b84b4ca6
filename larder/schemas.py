"""Declared schemas of the raw feeds and of the warehouse tables.

Raw tables are always read with these schemas, so a feed that drifts fails at
the scan instead of deep inside a job. Money is ``decimal(14,2)``; wall-clock
times are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RANK_NUMBER = T.DecimalType(19, 5)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- raw feeds -------------------------------------------------------------

LOYALTY_RANKS = _struct(("id", L), ("name", S), ("bonus_percent", RANK_NUMBER),
                        ("min_payment_threshold", RANK_NUMBER))
LOYALTY_USERS = _struct(("id", L), ("order_user_id", S))
BONUS_OUTBOX = _struct(("id", L), ("event_ts", TS), ("event_type", S), ("event_value", S))
USER_DOCS = _struct(("_id", S), ("name", S), ("login", S), ("update_ts", TS))
MENU_ITEM = _struct(("_id", S), ("name", S), ("price", D), ("category", S))
RESTAURANT_DOCS = _struct(("_id", S), ("name", S), ("update_ts", TS),
                          ("menu", T.ArrayType(MENU_ITEM, True)))
ORDER_ITEM = _struct(("id", S), ("name", S), ("price", D), ("quantity", I))
ORDER_STATUS = _struct(("status", S), ("dttm", TS))
ORDER_DOCS = _struct(
    ("_id", S), ("final_status", S), ("date", S),
    ("restaurant", _struct(("id", S))), ("user", _struct(("id", S))),
    ("update_ts", TS), ("cost", D), ("payment", D), ("bonus_payment", D),
    ("bonus_grant", D), ("order_items", T.ArrayType(ORDER_ITEM, True)),
    ("statuses", T.ArrayType(ORDER_STATUS, True)))
API_PAGES = _struct(
    ("page_id", L), ("resource", S), ("restaurant_id", S), ("window_from", TS),
    ("window_to", TS), ("page_offset", I), ("page_limit", I), ("fetched_at", TS),
    ("http_status", I), ("body", S))

RAW = {
    "loyalty_ranks": LOYALTY_RANKS,
    "loyalty_users": LOYALTY_USERS,
    "bonus_outbox": BONUS_OUTBOX,
    "user_docs": USER_DOCS,
    "restaurant_docs": RESTAURANT_DOCS,
    "order_docs": ORDER_DOCS,
    "api_pages": API_PAGES,
}

# Column that stamps each raw row with the time it became visible to a loader.
RAW_STAMP = {
    "bonus_outbox": "event_ts",
    "user_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "order_docs": "update_ts",
    "api_pages": "fetched_at",
}

# --- documents as the detail layer reads them back from staged JSON ----------

USER_DOC_JSON = _struct(("_id", S), ("name", S), ("login", S))
RESTAURANT_DOC_JSON = _struct(
    ("_id", S), ("name", S), ("update_ts", TS),
    ("menu", T.ArrayType(_struct(("_id", S), ("name", S), ("price", T.DecimalType(38, 10))), True)))
ORDER_DOC_JSON = _struct(("_id", S), ("final_status", S), ("date", S),
                         ("restaurant", _struct(("id", S))), ("user", _struct(("id", S))))
API_NAMED_RECORD = _struct(("_id", S), ("name", S))

# --- warehouse tables --------------------------------------------------------

STG_RANKS = LOYALTY_RANKS
STG_BONUS_USERS = LOYALTY_USERS
STG_EVENTS = BONUS_OUTBOX
STG_DOCUMENT = _struct(("object_id", S), ("object_value", S), ("update_ts", TS))
STG_API_RESTAURANTS = _struct(("restaurant_id", S), ("restaurant_data", S), ("update_ts", TS))
STG_COURIERS = _struct(("courier_id", S), ("courier_data", S), ("update_ts", TS))
STG_DELIVERIES = _struct(("delivery_id", S), ("delivery_data", S), ("update_ts", TS))
CURSORS = _struct(("workflow_key", S), ("workflow_settings", S))

DM_USERS = _struct(("id", L), ("user_id", S), ("user_name", S), ("user_login", S))
DM_RESTAURANTS = _struct(("id", L), ("restaurant_id", S), ("restaurant_name", S),
                         ("active_from", TS), ("active_to", TS))
DM_TIMESTAMPS = _struct(("id", L), ("ts", TS), ("year", I), ("month", I), ("day", I),
                        ("time", S), ("date", T.DateType()))
DM_PRODUCTS = _struct(("id", L), ("restaurant_id", L), ("restaurant_key", S), ("product_id", S),
                      ("product_name", S), ("product_price", MONEY), ("active_from", TS),
                      ("active_to", TS))
DM_ORDERS = _struct(("id", L), ("order_key", S), ("order_status", S), ("restaurant_key", S),
                    ("order_ts", TS), ("user_key", S), ("courier_key", S), ("restaurant_id", L),
                    ("timestamp_id", L), ("user_id", L), ("courier_id", L))
FCT_PRODUCT_SALES = _struct(("product_key", S), ("order_key", S), ("product_id", L),
                            ("order_id", L), ("count", I), ("price", MONEY), ("total_sum", MONEY),
                            ("bonus_payment", MONEY), ("bonus_grant", MONEY), ("event_id", L))
DM_COURIERS = _struct(("id", L), ("courier_id", S), ("courier_name", S))
DM_DELIVERIES = _struct(("delivery_id", S), ("courier_id", S), ("order_sum", MONEY),
                        ("courier_tips_sum", MONEY), ("courier_rate", D), ("order_key", S),
                        ("order_ts", TS))
DM_SETTLEMENT_REPORT = _struct(
    ("restaurant_id", S), ("restaurant_name", S), ("settlement_date", T.DateType()),
    ("orders_count", L), ("orders_total_sum", MONEY), ("orders_bonus_payment_sum", MONEY),
    ("orders_bonus_granted_sum", MONEY), ("order_processing_fee", MONEY),
    ("restaurant_reward_sum", MONEY))
DM_COURIER_LEDGER = _struct(
    ("courier_id", S), ("courier_name", S), ("settlement_year", I), ("settlement_month", I),
    ("orders_count", L), ("orders_total_sum", MONEY), ("rate_avg", D),
    ("order_processing_fee", MONEY), ("courier_order_sum", MONEY), ("courier_tips_sum", MONEY),
    ("courier_reward_sum", MONEY))


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
