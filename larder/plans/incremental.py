"""Two-run refreshes: what a warehouse holds after a run at one moment and a
later run over everything seen since.

Run 1 sees the feeds as they were before a cut-off; run 2 sees all rows and
re-checks only what changed, plus what run 1 could not resolve. Surrogate ids
of rows loaded in run 1 are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.merge import last_write_wins, upsert, upsert_newer
from larder.operators.store import TableStore
from larder.plans import marts
from larder.plans.detail import DetailLayer, fact_columns
from larder.plans.layers import StagedFromFeeds, detail_from_feeds
from larder.plans.warehouse import merge_months
from larder.sources.raw import Feeds


def orders_two_runs(feeds: Feeds, cut: dt.datetime) -> DataFrame:
    """Order dimension after run 1 (feeds before ``cut``) and run 2 (all feeds)."""
    run1 = detail_from_feeds(feeds.before(cut))
    staged2 = StagedFromFeeds(feeds)
    changed = staged2.orders.join(run1.staged.orders.select("object_id", "update_ts"),
                                  ["object_id", "update_ts"], "left_anti")
    rejected = run1.order_checks.where(F.col("reason").isNotNull()).select("object_id")
    recheck = changed.select("object_id").unionByName(rejected).distinct()
    run2 = DetailLayer(staged2, orders_to_check=recheck)
    return upsert(run1.dim_orders, run2.dim_orders, "order_key")


def facts_two_runs(feeds: Feeds, cut: dt.datetime) -> DataFrame:
    """Sales fact after run 1 (feeds before ``cut``) and run 2, which reads only the
    events run 1 did not stage plus the lines run 1 dropped for a missing product
    or order; a line replaces the stored one only with a greater (event id, position)."""
    run1 = detail_from_feeds(feeds.before(cut))
    staged2 = StagedFromFeeds(feeds)
    new_events = staged2.events.join(run1.staged.events.select("id"), "id", "left_anti")
    retry = (run1.fact_orphans.where(F.col("reason").isin("no_product", "no_order"))
             .select("event_id", "position"))
    retry_events = staged2.events.join(retry.select(F.col("event_id").alias("id")), "id", "left_semi")
    candidates = new_events.unionByName(retry_events).dropDuplicates(["id"])
    run2 = DetailLayer(staged2, events_to_read=candidates)
    lines = run2.kept_lines
    wanted = (lines.join(new_events.select(F.col("id").alias("event_id")), "event_id", "left_semi")
              .unionByName(lines.join(retry, ["event_id", "position"], "left_semi")))
    incoming = last_write_wins(wanted, ["product_key", "order_key"],
                               [F.col("event_id").desc(), F.col("position").desc()])
    stored = run1.winning_lines
    merged = upsert_newer(stored, incoming.select(*stored.columns), ["product_key", "order_key"],
                          ["event_id", "position"])
    return fact_columns(merged)


def settlement_two_runs(feeds: Feeds, cut: dt.datetime) -> DataFrame:
    """Settlement mart after a full run over feeds before ``cut`` and an incremental
    run over all feeds from the mart's high-water date on."""
    run1 = detail_from_feeds(feeds.before(cut))
    mart1 = marts.settlement_report(run1.dim_restaurants, run1.dim_orders, run1.fact_product_sales)
    mart1 = mart1.checkpoint(eager=True)
    run2 = detail_from_feeds(feeds)
    return marts.settlement_since_high_water(mart1, run2.dim_restaurants, run2.dim_orders,
                                             run2.fact_product_sales)


def ledger_two_runs(feeds: Feeds, cut: dt.datetime, store: TableStore) -> DataFrame:
    """Courier ledger computed and stored before ``cut``, then merged with the ledger over all feeds.

    The ledger is stored by month, and the second run rewrites only months that change.
    """
    for seen in (feeds.before(cut), feeds):
        d = detail_from_feeds(seen)
        ledger = marts.courier_ledger(d.dim_couriers, d.dim_orders, d.fact_product_sales, d.dim_deliveries)
        merge_months(store, "dm_courier_ledger", schemas.DM_COURIER_LEDGER, ledger, marts.LEDGER_KEY, marts.ledger_month())
    return store.read("dm_courier_ledger", schemas.DM_COURIER_LEDGER)
