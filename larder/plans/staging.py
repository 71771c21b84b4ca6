"""Staging: raw feeds to keyed envelopes, newest version per key.

Each function returns the staged table a full load from an empty cursor
produces. Batched, resumable loads of the same tables live in
``larder.plans.loads`` and give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import json as J
from larder.operators.merge import last_write_wins
from larder.operators.quality import first_failure
from larder.sources import pages

# Initial cursor of the document loads: versions at or before it are never read.
DOCUMENT_START = dt.datetime(2022, 1, 1)

RANK_REJECT_REASONS = ("null_name", "null_percent", "null_threshold", "negative_percent",
                       "negative_threshold")


def rank_rules():
    """The staging table's not-null and non-negative rules, in checking order."""
    return [
        ("null_name", F.col("name").isNull()),
        ("null_percent", F.col("bonus_percent").isNull()),
        ("null_threshold", F.col("min_payment_threshold").isNull()),
        ("negative_percent", F.col("bonus_percent") < 0),
        ("negative_threshold", F.col("min_payment_threshold") < 0),
    ]


def rank_checks(ranks: DataFrame) -> DataFrame:
    """Ranks with ``reason``: the first rule each breaks, null when it passes."""
    return ranks.withColumn("reason", first_failure(rank_rules()))


def stage_ranks(ranks: DataFrame) -> DataFrame:
    return rank_checks(ranks).where(F.col("reason").isNull()).drop("reason")


def rank_rejects(ranks: DataFrame) -> DataFrame:
    return rank_checks(ranks).where(F.col("reason").isNotNull())


def stage_bonus_users(users: DataFrame) -> DataFrame:
    return users.select(*schemas.columns(schemas.STG_BONUS_USERS))


def stage_events(outbox: DataFrame) -> DataFrame:
    return outbox.select(*schemas.columns(schemas.STG_EVENTS))


def newest_documents(docs: DataFrame, schema, start: dt.datetime = DOCUMENT_START) -> DataFrame:
    """Newest version per ``_id`` among versions after ``start``, as staged envelopes.

    Versions equal in (_id, update_ts) are copies, so update_ts orders a key's
    versions totally. The JSON text is built only for the winning versions.
    """
    after = docs.where(F.col("update_ts") > F.lit(start).cast("timestamp_ntz"))
    newest = last_write_wins(after, "_id", [F.col("update_ts").desc()])
    return newest.select(F.col("_id").alias("object_id"),
                         J.canonical_json(schema).alias("object_value"),
                         "update_ts")


def stage_restaurant_docs(docs: DataFrame) -> DataFrame:
    return newest_documents(docs, schemas.RESTAURANT_DOCS)


def stage_user_docs(docs: DataFrame) -> DataFrame:
    return newest_documents(docs, schemas.USER_DOCS)


def stage_order_docs(docs: DataFrame) -> DataFrame:
    return newest_documents(docs, schemas.ORDER_DOCS)


def order_fields(docs: DataFrame) -> DataFrame:
    """What the detail layer reads of the newest order versions, without their items and history."""
    after = docs.where(F.col("update_ts") > F.lit(DOCUMENT_START).cast("timestamp_ntz")).select(
        F.col("_id").alias("object_id"), "final_status", "date", F.col("restaurant.id").alias("restaurant_key"),
        F.col("user.id").alias("user_key"), "update_ts")
    return last_write_wins(after, "object_id", [F.col("update_ts").desc()]).select(
        "object_id", F.col("object_id").alias("order_key"), "final_status", "date", "restaurant_key", "user_key")


def _stage_api(api_pages: DataFrame, resource: str, key_path: str, key: str, data: str) -> DataFrame:
    newest = pages.newest_records(api_pages, resource, key_path, key)
    return newest.select(key, J.canonical_variant_json(F.col("record")).alias(data),
                         F.col("fetched_at").alias("update_ts"))


def stage_api_restaurants(api_pages: DataFrame) -> DataFrame:
    return _stage_api(api_pages, "restaurants", "$._id", "restaurant_id", "restaurant_data")


def stage_api_couriers(api_pages: DataFrame) -> DataFrame:
    return _stage_api(api_pages, "couriers", "$._id", "courier_id", "courier_data")


def stage_deliveries(api_pages: DataFrame) -> DataFrame:
    return _stage_api(api_pages, "deliveries", "$.delivery_id", "delivery_id", "delivery_data")


def page_quarantine(api_pages: DataFrame, resource: str | None = None) -> DataFrame:
    """Responses that contribute nothing: failed requests and unparseable bodies."""
    pages_ = api_pages if resource is None else api_pages.where(F.col("resource") == resource)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~J.is_json_text(F.col("body")), F.lit("bad_json")))
    return (pages_.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("page_id", "resource", "http_status", "fetched_at", "reason"))


def bad_payloads(outbox: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Outbox events with invalid JSON and API responses that failed or are invalid JSON."""
    events = (outbox.where(~J.is_json_text(F.col("event_value")))
              .select(F.lit("bonus_outbox").alias("source"), F.col("id").alias("row_id"),
                      F.lit("bad_json").alias("reason")))
    responses = page_quarantine(api_pages).select(
        F.lit("api_pages").alias("source"), F.col("page_id").alias("row_id"), "reason")
    return events.unionByName(responses)
