"""Small made-up shop tables written as Parquet, for tests that build their
own rows."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from orderlens.sources.schemas import RAW_TABLES


def write_tables(spark, customers=(), products=(), orders=(), items=(), status=(),
                 requests=()) -> str:
    """Write the given raw rows as a folder of tables and return the folder."""
    folder = tempfile.mkdtemp(prefix="shop-")
    rows = {"shop_customers": customers, "shop_products": products,
            "shop_orders": orders, "shop_order_items": items,
            "order_status_log": status, "report_requests": requests}
    for name, data in rows.items():
        spark.createDataFrame(list(data), RAW_TABLES[name]).coalesce(1) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


def item(item_id, order_id, product_id, quantity, price="10.00", discount="0"):
    return (item_id, order_id, product_id, quantity,
            None if price is None else Decimal(price),
            None if discount is None else Decimal(discount))


def product(product_id, name="Desk Lamp", category="Home"):
    return (product_id, name, category, None if category is None else "Sub",
            Decimal("100.00"))


def order(order_id, customer_id, date, status="PLACED", region="NORTH"):
    return (order_id, None if customer_id is None else str(customer_id), date, status,
            region)
