"""Stored API responses: unwrapping, paging order and delivery windows.

Every response the delivery API returned is a row of ``api_pages``. These
functions replay the loaders' paging rules over that table in parallel: the
choice of page per offset, the stop at the first empty or short page, and the
newest record per key, all as window and join plans rather than request loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.times import parse_fraction_text
from larder.operators.merge import last_write_wins

PAGE_SIZE = 50

# Newest record first: latest fetch, then the later response, then the later position.
def newest_record_order():
    return [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()]


def parsed_pages(api_pages: DataFrame, resource: str | None = None) -> DataFrame:
    """Successful responses (status 200, whole body one JSON value) with the body parsed."""
    pages = api_pages if resource is None else api_pages.where(F.col("resource") == resource)
    return (pages.where(F.col("http_status") == 200)
            .withColumn("parsed", J.parse_json_text(F.col("body")))
            .where(F.col("parsed").isNotNull())
            .drop("body"))


def unwrap(api_pages: DataFrame, resource: str | None = None) -> DataFrame:
    """One row per record of every successful response, with its page columns.

    Columns: the page's columns without the body, ``position`` (0-based index in
    the record array) and ``record`` (VARIANT).
    """
    pages = parsed_pages(api_pages, resource)
    return (pages.select("*", F.posexplode(J.page_records(F.col("parsed"))).alias("position", "record"))
            .drop("parsed"))


def unwrap_pages(api_pages: DataFrame) -> DataFrame:
    """Stored responses of all resources as one row per record (JSON text)."""
    return unwrap(api_pages).select(
        "page_id", "resource", F.col("position").cast("int").alias("position"),
        J.canonical_variant_json(F.col("record")).alias("record"))


def newest_records(api_pages: DataFrame, resource: str, key_path: str, key_name: str) -> DataFrame:
    """The newest record per string key among all successful responses of a resource."""
    records = (unwrap(api_pages, resource)
               .withColumn(key_name, J.string_field(F.col("record"), key_path))
               .where(F.col(key_name).isNotNull()))
    return last_write_wins(records, key_name, newest_record_order())


def delivery_last_write_wins(api_pages: DataFrame) -> DataFrame:
    """Per delivery id, the record that wins among repeated fetches, and how many copies exist."""
    records = (unwrap(api_pages, "deliveries")
               .withColumn("delivery_id", J.string_field(F.col("record"), "$.delivery_id"))
               .where(F.col("delivery_id").isNotNull()))
    w = Window.partitionBy("delivery_id")
    ranked = records.withColumn("copies", F.count(F.lit(1)).over(w))
    winners = last_write_wins(ranked, "delivery_id", newest_record_order())
    return winners.select("delivery_id", "page_id", F.col("position").cast("int").alias("position"),
                          "copies")


def _chosen_pages(pages: DataFrame, group: list[str]) -> DataFrame:
    """For each group and offset, the successful page fetched last."""
    return last_write_wins(pages, group + ["page_offset"],
                           [F.col("fetched_at").desc(), F.col("page_id").desc()])


def _read_windows(pages: DataFrame, group: list[str], page_size: int) -> DataFrame:
    """Pages a sequential reader would read of each group: offsets 0, size, 2*size, ... until the
    first missing or empty page, and no further than the first short one."""
    counted = (pages.withColumn("records", J.page_records(F.col("parsed")))
               .withColumn("n_records", F.size("records"))
               .where((F.col("page_offset") % page_size == 0) & (F.col("n_records") > 0))
               .withColumn("n", (F.col("page_offset") / page_size).cast("long")))
    w = Window.partitionBy(*group).orderBy("n")
    short = (F.col("n_records") < F.col("page_limit")).cast("int")
    earlier_short = F.coalesce(F.sum(short).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (counted.withColumns({"rn": F.row_number().over(w) - 1, "earlier_short": earlier_short})
            .where((F.col("n") == F.col("rn")) & (F.col("earlier_short") == 0)))


def read_paged(api_pages: DataFrame, resource: str = "couriers", page_size: int = PAGE_SIZE) -> DataFrame:
    """A whole id-sorted resource read page by page from offset 0 until the first empty page.

    Columns: ``position`` (offset + index in page), ``_id``, ``name``; duplicates kept. The end
    is found from page numbers alone: it is the least number without records that follows
    one with records, or 0. So pages stay spread over all tasks.
    """
    number = (F.col("page_offset") / page_size).cast("long")
    filled = (_chosen_pages(parsed_pages(api_pages, resource), [])
              .select("page_offset", J.page_records(F.col("parsed")).alias("records"))
              .where((F.col("page_offset") % page_size == 0) & (F.size("records") > 0)).withColumn("n", number))
    start = api_pages.sparkSession.range(1).select(F.col("id").alias("n"))
    ends = filled.select((F.col("n") + 1).alias("n")).union(start).join(filled.select("n"), "n", "left_anti").agg(F.min("n"))
    rows = filled.where(F.col("n") < ends.scalar()).select("page_offset", F.posexplode("records").alias("idx", "record"))
    return rows.select(
        (F.col("page_offset") + F.col("idx")).cast("long").alias("position"),
        F.try_variant_get("record", "$._id", "string").alias("_id"),
        F.try_variant_get("record", "$.name", "string").alias("name"))


WINDOW = ["restaurant_id", "window_from"]


def read_delivery_windows(api_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each restaurant-day window read page by page, stopping after an empty or short page.

    Columns: window, page columns, ``position`` within the page and ``record``.
    """
    pages = _chosen_pages(parsed_pages(api_pages, "deliveries"), WINDOW)
    read = _read_windows(pages, WINDOW, page_size)
    return read.select(*WINDOW, "page_offset", "page_id", "fetched_at",
                       F.posexplode("records").alias("position", "record"))


def window_progress(api_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """How far each restaurant-day window can be read without a gap.

    ``next_offset`` is the first offset without a successful page, and ``complete`` tells
    whether an empty or short page comes before it. Windows without a first page have no row.
    """
    is_last = F.size(J.page_records(F.col("parsed"))) < F.greatest("page_limit", F.lit(1))
    sizes = (parsed_pages(api_pages, "deliveries").where(F.col("page_offset") % page_size == 0)
             .select(*WINDOW, "page_offset", "page_id", "fetched_at", is_last.alias("is_last")))
    w = Window.partitionBy(*WINDOW).orderBy("page_offset")
    in_order = _chosen_pages(sizes, WINDOW).withColumn("expected", (F.row_number().over(w) - 1) * page_size)
    return (in_order.where(F.col("page_offset") == F.col("expected")).groupBy(*WINDOW)
            .agg((F.max("page_offset") + page_size).alias("next_offset"), F.max("is_last").alias("complete")))


def read_paged_per_key(api_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    records = read_delivery_windows(api_pages, page_size)
    return records.select(*WINDOW, "page_offset", F.col("position").cast("int").alias("position"),
                          F.try_variant_get("record", "$.delivery_id", "string").alias("delivery_id"))


def read_trailing_window(api_pages: DataFrame, as_of: dt.datetime, days_back: int = 7,
                         page_size: int = PAGE_SIZE) -> DataFrame:
    """Deliveries whose order time lies in [as_of - days_back, as_of), newest record per id."""
    records = read_delivery_windows(api_pages, page_size)
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days_back))
    typed = records.select(
        "*",
        F.try_variant_get("record", "$.delivery_id", "string").alias("delivery_id"),
        parse_fraction_text(F.try_variant_get("record", "$.order_ts", "string")).alias("order_ts"))
    inside = typed.where(F.col("delivery_id").isNotNull()
                         & (F.col("order_ts") >= start) & (F.col("order_ts") < end))
    newest = last_write_wins(inside, "delivery_id", newest_record_order())
    return newest.select(
        "delivery_id", "restaurant_id",
        F.try_variant_get("record", "$.order_id", "string").alias("order_key"),
        F.try_variant_get("record", "$.courier_id", "string").alias("courier_id"),
        "order_ts")


def page_by_offset(dim_couriers: DataFrame, offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """One page of couriers in courier-id order: positions offset .. offset+limit-1.

    Planned as a sorted top-(offset+limit) with an offset, not a full sort.
    """
    ordered = dim_couriers.select("courier_id", "courier_name").orderBy(F.col("courier_id").asc())
    page = ordered.limit(offset + limit).offset(offset)
    w = Window.orderBy(F.col("courier_id").asc())
    return page.select((F.row_number().over(w) - 1 + F.lit(offset)).cast("long").alias("position"),
                       "courier_id", "courier_name")
