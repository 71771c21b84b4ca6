"""Reports that compare amounts, prices, service and fetched days; inputs are made up, expected rows worked out by hand."""

import datetime as dt
import json
from decimal import Decimal
from types import SimpleNamespace

import fixture
from larder import schemas
from larder.plans import amounts, marts
from larder.plans.layers import detail_from_feeds
from larder.plans.service import delivery_backfill_plan, restaurant_scorecard

D = Decimal
T = fixture.T0


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_order_amount_reconciliation(spark):
    """The newest document counts: o1 differs from it by a cent, o2 has no cost, o6 agrees once rounded."""
    docs = [("o1", 0, 450.10), ("o1", 1, 450.11), ("o2", 0, 150.0), ("o2", 1, None), ("o6", 0, 2999.995), ("o3", 0, 1.0)]
    docs = spark.createDataFrame([(key, T + dt.timedelta(days=n), cost) for key, n, cost in docs], "_id string, update_ts timestamp_ntz, cost double")
    assert rows(amounts.order_amount_reconciliation(detail_from_feeds(fixture.feeds(spark)), docs)) == [
        ("o1", "r1", dt.datetime(2022, 10, 1, 10), D("450.11"), D("450.10"), D("450.10")),
        ("o2", "r1", dt.datetime(2022, 10, 1, 12, 30), None, D("150.00"), D("150.00"))]


def test_menu_price_deviations(spark):
    """A menu counts from its own time on; r2 had none when o6 was ordered, and that of r1 never counts for it."""
    noon = dt.datetime(2022, 10, 1, 12)
    menu = lambda *prices: [(key, "Dish", price, None) for key, price in prices]
    docs = [("r1", "R", T, menu(("p1", 199.99), ("p2", 50.1), ("p3", 300.0))), ("r1", "R", noon, menu(("p2", 50.0), ("p2", 45.0))),
            ("r1", "R", noon, menu(("p2", 50.0), ("p2", 45.0))), ("r1", "R", noon + dt.timedelta(minutes=1), []),
            ("r2", "S", dt.datetime(2022, 12, 1), menu(("p3", 300.0)))]
    detail = detail_from_feeds(fixture.feeds(spark))
    got = amounts.menu_price_deviations(detail.dim_orders, detail.fact_product_sales, spark.createDataFrame(docs, schemas.RESTAURANT_DOCS))
    assert rows(got) == [
        ("p1", "o1", "r1", dt.datetime(2022, 10, 1, 10), 2, D("200.00"), D("199.99"), D("0.02")),
        ("p2", "o2", "r1", dt.datetime(2022, 10, 1, 12, 30), 3, D("50.00"), D("45.00"), D("15.00")),
        ("p3", "o6", "r2", dt.datetime(2022, 11, 1, 12), 10, D("300.00"), None, None)]


def test_monthly_margin(spark):
    d = detail_from_feeds(fixture.feeds(spark))
    settlement = marts.settlement_report(d.dim_restaurants, d.dim_orders, d.fact_product_sales)
    ledger = marts.courier_ledger(d.dim_couriers, d.dim_orders, d.fact_product_sales, d.dim_deliveries)
    november = (2022, 11, D("750.00"), D("100.00"), D("395.00"), D("455.00"))
    assert rows(amounts.monthly_margin(settlement, ledger)) == [(2022, 10, D("150.03"), D("30.00"), D("303.50"), D("-123.47")), november]
    assert rows(amounts.monthly_margin(settlement, ledger.where("settlement_month = 11"))) == [
        (2022, 10, D("150.03"), D("0.00"), D("0.00"), D("150.03")), november]


def test_settlement_adjustments(spark):
    day = dt.date(2022, 10, 1)
    mart = lambda *found: spark.createDataFrame([(key, day, D(reward)) for key, reward in found],
                                                "restaurant_id string, settlement_date date, restaurant_reward_sum decimal(14,2)")
    names = spark.createDataFrame([(key, key.upper()) for key in "abcde"], "restaurant_id string, restaurant_name string")
    got = amounts.settlement_adjustments(mart(("a", "5.00"), ("b", "7.50"), ("c", "1.00")), mart(("a", "5.00"), ("b", "7.25"), ("d", "2.00"), ("e", "0.00")), names)
    assert rows(got) == [("b", "B", day, D("7.50"), D("7.25"), D("-0.25")), ("c", "C", day, D("1.00"), D("0.00"), D("-1.00")),
                         ("d", "D", day, D("0.00"), D("2.00"), D("2.00"))]


def final_orders(spark, *found):
    return spark.createDataFrame([(key, key, status, restaurant, ts) for key, status, restaurant, ts in found],
                                 "object_id string, order_key string, order_status string, restaurant_key string, ts timestamp_ntz")


def deliveries(spark, *records):
    return spark.createDataFrame([(f"d{n}", json.dumps(r), T) for n, r in enumerate(records)], schemas.STG_DELIVERIES)


def test_restaurant_scorecard(spark):
    took = lambda order, end, rate=None, start="2022-09-30 12:00:00": {"order_id": order, "order_ts": start, "delivery_ts": end, "rate": rate}
    october = dt.datetime(2022, 10, 1)
    detail = SimpleNamespace(
        final_orders=final_orders(spark, ("o1", "CLOSED", "r1", T), ("o2", "CLOSED", "r1", T), ("o3", "CANCELLED", "r1", T), ("o4", "CANCELLED", "r1", october),
                                  ("o5", "CLOSED", "gone", T)),
        dim_restaurants=spark.createDataFrame([("r1", "Place")], "restaurant_id string, restaurant_name string"),
        staged=SimpleNamespace(deliveries=deliveries(
            spark, took("o1", "2022-09-30 12:00:10.9", 4), took("o1", "2022-09-30 12:00:20", "5"), took("o2", "2022-09-30 11:59:58.5", 5),
            took("o2", "2022-09-30 12:00:30"), took("o2", "soon", 3), took("o3", "2022-09-30 13:00:00", 1), took("o9", "2022-09-30 13:00:00", 1))))
    assert rows(restaurant_scorecard(detail)) == [("r1", "Place", 2022, 10, 0, 1, None, None, None), ("r1", "Place", 2022, 9, 2, 1, 10, 30, 4.0)]


def test_delivery_backfill_plan(spark):
    """Days: 1 ends with a short page, 2 after a full one, 3 with an empty page fetched again after a failure,
    4 lacks its first page, 5 was never fetched, 6 ended short in an older fetch only."""
    def page(n, day, offset, records, limit=1, status=200, resource="deliveries"):
        start = dt.datetime(2022, 10, day)
        return (n, resource, "r1", start, start, offset, limit, T, status, json.dumps([{"_id": "r1", "delivery_id": "x"}] * records))
    api_pages = spark.createDataFrame([
        page(1, 1, 0, 1, resource="restaurants"), page(2, 1, 0, 1, limit=2), page(3, 2, 0, 1), page(4, 3, 0, 1), page(5, 3, 50, 0, status=500),
        page(6, 3, 50, 0), page(7, 4, 50, 0), page(8, 6, 0, 0), page(9, 6, 0, 1), page(10, 6, 50, 1), page(11, 6, 60, 0)], schemas.API_PAGES)
    late = dt.datetime(2022, 10, 2, 23, 59)
    detail = SimpleNamespace(
        final_orders=final_orders(spark, ("o1", "CLOSED", "r1", late), ("o2", "CLOSED", "r1", late), ("o3", "CANCELLED", "r1", late), ("o4", "CLOSED", "r1", late),
                                  ("o5", "CLOSED", "r2", late), ("o6", "CLOSED", "r1", dt.datetime(2022, 10, 1))),
        staged=SimpleNamespace(deliveries=deliveries(spark, {"order_id": "o4"}, {"order_id": None}, {})))
    day = lambda n: dt.date(2022, 10, n)
    assert rows(delivery_backfill_plan(api_pages, detail, day(1), day(6))) == [
        ("r1", day(2), 50, 2), ("r1", day(4), 0, 0), ("r1", day(5), 0, 0), ("r1", day(6), 100, 0)]
