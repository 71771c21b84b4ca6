"""Orders that an incremental settlement misses, on the hand-made feeds with arrivals set by hand."""

import datetime as dt

from fixture import feeds
from pyspark.sql import functions as F

from larder.plans.layers import detail_from_feeds
from larder.plans.reports import late_orders_unsettled
from larder.sources.raw import Feeds

TABLES = ("loyalty_ranks", "loyalty_users", "bonus_outbox", "user_docs", "restaurant_docs", "order_docs", "api_pages")


def missed(spark, late_order: str | None) -> list[str]:
    """The report where every order arrives on its day's evening, but ``late_order`` a year later."""
    f = feeds(spark)
    tables = {name: f.table(name) for name in TABLES}
    evening = F.to_timestamp_ntz(F.concat(F.substring("date", 1, 10), F.lit(" 23:00:00")))
    late = F.lit(dt.datetime(2023, 12, 1)).cast("timestamp_ntz")
    tables["order_docs"] = f.order_docs.withColumn(
        "update_ts", F.when(F.col("_id") == F.lit(late_order), late).otherwise(evening))
    again = f.api_pages.where("page_id = 10").withColumns({"page_id": F.lit(99).cast("long"), "fetched_at": late})
    tables["api_pages"] = f.api_pages.union(again)
    given = Feeds.of(spark, tables)
    return [r["order_key"] for r in late_orders_unsettled(detail_from_feeds(given), given).collect()]


def test_a_delivery_fetched_again_does_not_make_its_order_late(spark):
    assert missed(spark, None) == []


def test_an_order_closed_after_later_days_were_settled_is_listed(spark):
    assert missed(spark, "o2") == ["o2"]
