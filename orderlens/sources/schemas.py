"""Declared schemas of the raw shop tables.

Raw tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()), ("customer_name", StringType()),
    ("email", StringType()), ("registration_date", DateType()),
    ("customer_type", StringType()))

RAW_PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()),
    ("category", StringType()), ("subcategory", StringType()),
    ("cost_price", DecimalType(12, 2)))

RAW_ORDERS = _schema(
    ("order_id", LongType()), ("customer_id", StringType()),
    ("order_date", StringType()), ("status", StringType()),
    ("region_code", StringType()))

RAW_ORDER_ITEMS = _schema(
    ("item_id", LongType()), ("order_id", LongType()),
    ("product_id", LongType()), ("quantity", IntegerType()),
    ("unit_price", DecimalType(12, 2)), ("discount_percent", DecimalType(5, 2)))

RAW_STATUS_LOG = _schema(
    ("order_id", LongType()), ("status", StringType()),
    ("changed_at", TimestampNTZType()))

RAW_REPORT_REQUESTS = _schema(
    ("request_id", LongType()), ("report_type", StringType()),
    ("start_date", StringType()), ("end_date", StringType()))

CLEAN_ORDERS = _schema(
    ("order_id", LongType()), ("customer_id", LongType()),
    ("order_date", TimestampNTZType()), ("status", StringType()),
    ("region_code", StringType()))

CLEAN_PRODUCTS = RAW_PRODUCTS
CLEAN_ORDER_ITEMS = RAW_ORDER_ITEMS
CLEAN_CUSTOMERS = RAW_CUSTOMERS

RAW_TABLES = {
    "shop_customers": RAW_CUSTOMERS,
    "shop_products": RAW_PRODUCTS,
    "shop_orders": RAW_ORDERS,
    "shop_order_items": RAW_ORDER_ITEMS,
    "order_status_log": RAW_STATUS_LOG,
    "report_requests": RAW_REPORT_REQUESTS,
}
