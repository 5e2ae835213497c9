"""Typed readers of the raw shop tables and the clean tables derived from them."""

from orderlens.sources.tables import (CleanTables, ShopTables, clean_order_items,
                                      clean_orders, clean_products,
                                      order_lines, read_raw)

__all__ = ["CleanTables", "ShopTables", "clean_order_items", "clean_orders", "clean_products",
           "order_lines", "read_raw"]
