"""DuckDB statements that restate what the warehouse queries return.

Each statement is the shared table prefix (``warehouse_tables.sql``) followed
by the query's own tail in ``checks/<name>.sql``. They run over the raw feed
tables registered as views under their own names, and serve as an
independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
ORDERS_ANY_COURIER = ("settlement_report_any_courier",)


def names() -> list[str]:
    return sorted(p.stem for p in (HERE / "checks").glob("*.sql")) + list(ORDERS_ANY_COURIER)


def statement(name: str) -> str:
    tail_name = "settlement_report" if name in ORDERS_ANY_COURIER else name
    orders = "dim_orders_any_courier" if name in ORDERS_ANY_COURIER else "dim_orders"
    prefix = (HERE / "warehouse_tables.sql").read_text()
    tail = (HERE / "checks" / f"{tail_name}.sql").read_text()
    return (prefix + "\n" + tail).replace("{orders}", orders)
