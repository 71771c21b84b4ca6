"""Hand-computed results on the small fixture: rejects, rounding and both ledgers."""

from decimal import Decimal

import pytest

import fixture
from larder.plans import marts
from larder.plans.layers import detail_from_feeds


@pytest.fixture(scope="module")
def detail(spark):
    return detail_from_feeds(fixture.feeds(spark))


def D(x):
    return Decimal(x)


def test_dimension_sizes(detail):
    assert detail.dim_timestamps.count() == 6
    assert detail.dim_products.count() == 3
    assert sorted(r.order_key for r in detail.dim_orders.collect()) == ["o1", "o2", "o3", "o6"]
    assert detail.fact_product_sales.count() == 5


def test_menu_price_is_truncated(detail):
    prices = {r.product_id: r.product_price for r in detail.dim_products.collect()}
    assert prices == {"p1": D("199.00"), "p2": D("50.00"), "p3": D("300.00")}


def test_order_rejects_first_reason(detail):
    got = {r.reason: r.orders for r in detail.order_rejects.collect()}
    assert got == {"no_status": 1, "no_restaurant": 1, "no_timestamp": 1, "no_user": 1, "no_courier": 1}


def test_later_event_overwrites_and_absent_bonus_is_zero(detail):
    facts = {(r.product_key, r.order_key): r for r in detail.fact_product_sales.collect()}
    assert facts[("p2", "o2")]["count"] == 3 and facts[("p2", "o2")].event_id == 5
    assert facts[("p3", "o3")].bonus_payment == D("0.00") and facts[("p3", "o3")].bonus_grant == D("0.00")
    orphans = {(r.event_id, r.position): r.reason for r in detail.fact_orphans.collect()}
    assert orphans == {(4, 1): "no_product", (6, 0): "no_order"}


def test_settlement_rounds_once(detail):
    rows = marts.settlement_report(detail.dim_restaurants, detail.dim_orders,
                                   detail.fact_product_sales).collect()
    got = {(r.restaurant_id, str(r.settlement_date)): tuple(r)[3:] for r in rows}
    assert got == {
        ("r1", "2022-10-01"): (2, D("600.10"), D("10.00"), D("30.00"), D("150.03"), D("440.08")),
        ("r2", "2022-11-01"): (1, D("3000.00"), D("100.00"), D("0.00"), D("750.00"), D("2150.00")),
    }


def _ledger(rows):
    return {(r.courier_id, r.settlement_year, r.settlement_month):
            (r.orders_count, r.orders_total_sum, round(r.rate_avg, 6), r.order_processing_fee,
             r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum) for r in rows}


def test_courier_ledger(detail):
    rows = marts.courier_ledger(detail.dim_couriers, detail.dim_orders, detail.fact_product_sales,
                                detail.dim_deliveries).collect()
    assert _ledger(rows) == {
        ("c1", 2022, 10): (2, D("600.10"), 4.5, D("150.03"), D("175.00"), D("10.00"), D("184.50")),
        ("c1", 2022, 11): (1, D("3000.00"), 5.0, D("750.00"), D("300.00"), D("100.00"), D("395.00")),
        ("c2", 2022, 10): (1, D("300.00"), 3.0, D("75.00"), D("100.00"), D("20.00"), D("119.00")),
    }


def test_courier_ledger_as_written(detail):
    rows = marts.courier_ledger_as_written(detail.dim_couriers, detail.dim_orders, detail.fact_product_sales,
                                           detail.dim_deliveries).collect()
    assert _ledger(rows) == {
        ("c1", 2022, 10): (2, D("1800.30"), 4.666667, D("450.08"), D("864.02"), D("330.00"), D("1177.52")),
        ("c1", 2022, 11): (1, D("9000.00"), 4.666667, D("2250.00"), D("288.01"), D("110.00"), D("392.51")),
        ("c2", 2022, 10): (1, D("300.00"), 3.0, D("75.00"), D("100.00"), D("20.00"), D("119.00")),
    }
