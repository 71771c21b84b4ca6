"""Field and reference checks, menu history and loyalty ranks; inputs are made up, expected rows worked out by hand."""

import datetime as dt
import json
from decimal import Decimal
from types import SimpleNamespace

import fixture
from larder import schemas
from larder.plans.field_checks import check_foreign_key, check_rows
from larder.plans.layers import detail_from_feeds
from larder.plans.loyalty import loyalty_rank_review
from larder.plans.menus import menu_price_history

T = fixture.T0


def staged(spark) -> SimpleNamespace:
    def documents(schema, *docs):
        return spark.createDataFrame([(str(k), json.dumps(d), T) for k, d in docs], schema)

    payments = [{"product_id": "p1", "price": 10 ** 12, "quantity": 1.5, "bonus_payment": None}, {"product_id": "", "price": 999999999999.99, "quantity": 2},
                {"product_id": "p8", "price": "5", "quantity": 1, "bonus_grant": 0.5}, {"product_id": "p8"}]
    events = [(1, T, "bonus_transaction", json.dumps({"user_id": 7, "order_id": "o9", "product_payments": payments})),
              (2, T, "bonus_transaction", json.dumps({"user_id": "7", "order_id": "o1", "product_payments": []})),
              (3, T, "BONUS_TRANSACTION", json.dumps({"user_id": 9, "order_id": "o8"})), (4, T, "bonus_transaction", '{"user_id": 9')]
    return SimpleNamespace(
        users=documents(schemas.STG_DOCUMENT, ("u1", {"_id": "u1", "name": None, "login": 5})),
        restaurants=documents(schemas.STG_DOCUMENT, ("r1", {"_id": "r1", "name": "", "menu": [{"_id": "p1", "name": "Tea", "price": 3}, {"price": []}]}),
                              ("r2", {"_id": "r2", "name": "Bar", "menu": "none"})),
        orders=documents(schemas.STG_DOCUMENT, ("o1", {"_id": "o1", "final_status": "OPEN", "date": "", "restaurant": None, "user": {"id": "u1"}}),
                         ("o2", {"_id": "o2", "restaurant": {"id": "R1"}, "user": {"id": ""}, "order_items": [{"id": "p1"}, {"id": "p7"}, {"id": "p7"}, {}]})),
        couriers=documents(schemas.STG_COURIERS, ("c1", {"_id": "c" * 256, "name": "Long"})),
        deliveries=documents(schemas.STG_DELIVERIES, ("d1", {"delivery_id": "d1", "courier_id": "c1", "order_id": "o1", "sum": "5", "tip_sum": -1, "rate": 5}),
                             ("d2", {"delivery_id": "d2", "courier_id": "c2", "order_id": 3, "sum": 999999999999.995})),
        events=spark.createDataFrame(events, schemas.STG_EVENTS), bonus_users=spark.createDataFrame([(8, "u1"), (9, "u2")], schemas.STG_BONUS_USERS))


def test_check_rows(spark):
    got = {(r["source"], r["field"]): tuple(r)[2:] for r in check_rows(staged(spark)).collect()}
    found = {k: v for k, v in got.items() if sum(v[1:])}
    assert len(got) == 28 and got["users", "_id"] == (1, 0, 0, 0) and got["restaurants", "name"] == (2, 0, 0, 0)
    assert found == {
        ("users", "name"): (1, 1, 0, 0), ("users", "login"): (1, 0, 1, 0), ("restaurants", "menu"): (2, 0, 1, 0),
        ("menu_items", "_id"): (2, 1, 0, 0), ("menu_items", "name"): (2, 1, 0, 0), ("menu_items", "price"): (2, 0, 1, 0),
        ("orders", "final_status"): (2, 1, 0, 0), ("orders", "date"): (2, 1, 0, 0), ("orders", "restaurant.id"): (2, 1, 0, 0),
        ("couriers", "_id"): (1, 0, 0, 1),
        ("deliveries", "order_id"): (2, 0, 1, 0), ("deliveries", "order_ts"): (2, 2, 0, 0), ("deliveries", "sum"): (2, 0, 1, 1),
        ("deliveries", "tip_sum"): (2, 1, 0, 0), ("deliveries", "rate"): (2, 1, 0, 0),
        ("payments", "price"): (4, 1, 1, 1), ("payments", "quantity"): (4, 1, 1, 0), ("payments", "bonus_payment"): (4, 4, 0, 0),
        ("payments", "bonus_grant"): (4, 3, 0, 0)}


def test_check_foreign_key(spark):
    assert sorted(map(tuple, check_foreign_key(staged(spark)).collect())) == [
        ("delivery_courier", "c2", 1), ("loyalty_user", "u2", 1), ("order_product", "p7", 2), ("order_restaurant", "R1", 1),
        ("payment_account", "7", 1), ("payment_order", "o9", 1), ("payment_product", "p8", 2)]


def test_menu_price_history(spark):
    day = lambda n: dt.datetime(2022, 5, n)
    item = lambda key, price, name="Tea": (key, name, price, None)
    rows = [("r1", "R", day(1), [item("a", 10.9), item("b", 5.0)]), ("r1", "R", day(1), [item("a", 10.9), item("b", 5.0)]),
            ("r1", "R", day(2), [item("a", 99.0), item("a", 10.1)]),   # the later item counts; its price is cut to the same
            ("r1", "R", day(3), None), ("r1", "R", day(4), []),         # no menus, as if never written
            ("r1", "R", day(5), [item("a", 10.0, "Chai"), item("b", 5.0)]), ("r2", "S", day(2), [item("b", 5.5)]),
            ("", "none", day(1), [item("a", 1.0)]), ("r1", "R", dt.datetime(2021, 5, 1), [item("a", 1.0)])]
    got = menu_price_history(spark.createDataFrame(rows, schemas.RESTAURANT_DOCS)).collect()
    end, money = dt.datetime(2099, 12, 31), lambda n: Decimal(f"{n}.00")
    assert sorted(map(tuple, [r.asDict().values() for r in got])) == sorted([
        ("r1", "a", "Tea", money(10), day(1), day(5)), ("r1", "a", "Chai", money(10), day(5), end), ("r1", "b", "Tea", money(5), day(1), day(2)),
        ("r1", "b", "Tea", money(5), day(5), end), ("r2", "b", "Tea", money(5), day(2), end)])


def test_loyalty_rank_review(spark):
    """User u1 has closed order o1 (450.10 in payments), u2 has o2 (150) and o6 (3000)."""
    ranks = [(1, "Starter", Decimal(0), Decimal(0)), (2, "Mid", Decimal(5), Decimal("450.10")), (4, "Twin", Decimal(5), Decimal("450.10")),
             (3, "Top", Decimal(9), Decimal(4000))]
    accounts = [(1, "u1"), (2, "u2"), (3, "u2"), (4, "nobody")]
    event = lambda key, kind, **payload: (key, T, kind, json.dumps(payload))
    events = [event(30, "user_rank", user_id=1, rank_id=3), event(31, "user_rank", user_id=1, rank_id=2), event(32, "user_rank", user_id=1, rank_id="4"),
              event(33, "user_rank", user_id="2", rank_id=4), event(34, "USER_RANK", user_id=2, rank_id=4), event(36, "user_balance", user_id=3, balance=2.125),
              event(35, "user_balance", user_id=3, balance=7), event(37, "user_balance", user_id=3, balance="8")]
    detail = detail_from_feeds(fixture.feeds(spark))
    got = loyalty_rank_review(spark.createDataFrame(ranks, schemas.STG_RANKS), spark.createDataFrame(accounts, schemas.STG_BONUS_USERS),
                              spark.createDataFrame(events, schemas.STG_EVENTS), detail.dim_orders, detail.fact_product_sales)
    money = lambda text: Decimal(text)
    assert sorted(map(tuple, got.collect())) == [
        (1, "u1", 2, None, 1, money("450.10"), 4), (2, "u2", None, None, 2, money("3150.00"), 4), (3, "u2", None, money("2.13"), 2, money("3150.00"), 4),
        (4, "nobody", None, None, 0, money("0.00"), 1)]
