"""A small hand-made warehouse input whose results are worked out by hand.

Names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from larder import schemas
from larder.sources.raw import Feeds

T0 = dt.datetime(2022, 9, 30, 12, 0, 0)

MENUS = {
    "r1": [("p1", "Soup", 199.99), ("p2", "Tea", 50.0)],
    "r2": [("p3", "Cake", 300.0)],
}

# order, final_status, date, restaurant, user, delivery (courier, rate, sum, tip) or None
ORDERS = [
    ("o1", "CLOSED", "2022-10-01 10:00:00", "r1", "u1", ("c1", 5, 450.10, 10)),
    ("o2", "closed", "2022-10-01 12:30:00", "r1", "u2", ("c1", 4, 150, 0)),
    ("o3", "CANCELLED", "2022-10-02 09:00:00", "r2", "u1", ("c2", 3, 300, 20)),
    ("o4", "OPEN", "2022-10-02 11:00:00", "r1", "u1", None),
    ("o5", "CLOSED", "2022-10-03 08:00:00", "r9", "u9", None),
    ("o6", "CLOSED", "2022-11-01 12:00:00", "r2", "u2", ("c1", 5, 3000, 100)),
    ("o7", "CLOSED", "2022-10-04T08:00:00Z", "r1", "u1", None),
    ("o8", "CLOSED", "2022-10-01 10:00:00", "r1", "u9", None),
    ("o9", "CLOSED", "2022-10-01 10:00:00", "r1", "u1", None),
]

# event id, order, payment lines (product, price, quantity, bonus paid, bonus granted; None = absent)
EVENTS = [
    (1, "o1", [("p1", 200, 2, 10, 20), ("p2", 50.10, 1, 0, 2.50)]),
    (2, "o2", [("p2", 50, 1, 0, 0)]),
    (3, "o3", [("p3", 300, 1, None, None)]),
    (4, "o6", [("p3", 300, 10, 100, 0), ("p9", 1, 1, 0, 0)]),
    (5, "o2", [("p2", 50, 3, 0, 7.50)]),
    (6, "o4", [("p1", 200, 1, 0, 0)]),
    (7, "o1", []),
]


def _payload(order, lines):
    payments = []
    for product, price, qty, paid, granted in lines:
        line = {"product_id": product, "price": price, "quantity": qty}
        if paid is not None:
            line["bonus_payment"] = paid
        if granted is not None:
            line["bonus_grant"] = granted
        payments.append(line)
    return json.dumps({"user_id": 1, "order_id": order, "product_payments": payments})


def feeds(spark) -> Feeds:
    ranks = [(1, "Starter", Decimal("0"), Decimal("0"))]
    users = [(1, "u1")]
    outbox = [(eid, T0 + dt.timedelta(minutes=eid), "bonus_transaction", _payload(o, lines))
              for eid, o, lines in EVENTS]
    outbox.append((8, T0 + dt.timedelta(minutes=8), "user_rank", json.dumps({"user_id": 1, "rank_id": 1})))
    user_docs = [("u1", "Ann", "ann", T0), ("u2", "Bob", "bob", T0)]
    restaurant_docs = [(rid, f"Place {rid}", T0, [(p, n, price, None) for p, n, price in items])
                       for rid, items in MENUS.items()]
    order_docs = [(o, st, date, (r,), (u,), T0 + dt.timedelta(hours=i), 0.0, 0.0, 0.0, 0.0, [], [])
                  for i, (o, st, date, r, u, _) in enumerate(ORDERS)]
    pages = [
        (1, "couriers", None, None, None, 0, 50, T0, 200,
         json.dumps([{"_id": "c1", "name": "Courier One"}, {"_id": "c2", "name": "Courier Two"}])),
        (2, "couriers", None, None, None, 50, 50, T0, 200, "[]"),
        (3, "restaurants", None, None, None, 0, 50, T0, 200,
         json.dumps([{"_id": "r1", "name": "Place r1"}, {"_id": "r2", "name": "Place r2"}])),
    ]
    page_id = 10
    for o, _, date, r, _, delivery in ORDERS:
        if delivery is None:
            continue
        courier, rate, total, tip = delivery
        day = dt.datetime.fromisoformat(date[:10])
        record = {"order_id": o, "order_ts": date, "delivery_id": "d" + o[1:], "courier_id": courier,
                  "rate": rate, "sum": total, "tip_sum": tip}
        pages.append((page_id, "deliveries", r, day, day + dt.timedelta(days=1, microseconds=-1), 0, 50,
                      day + dt.timedelta(days=1), 200, json.dumps({"data": [record]})))
        page_id += 1
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)
    return Feeds.of(spark, {
        "loyalty_ranks": make(ranks, schemas.LOYALTY_RANKS),
        "loyalty_users": make(users, schemas.LOYALTY_USERS),
        "bonus_outbox": make(outbox, schemas.BONUS_OUTBOX),
        "user_docs": make(user_docs, schemas.USER_DOCS),
        "restaurant_docs": make(restaurant_docs, schemas.RESTAURANT_DOCS),
        "order_docs": make(order_docs, schemas.ORDER_DOCS),
        "api_pages": make(pages, schemas.API_PAGES),
    })
