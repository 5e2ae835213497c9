"""Inputs shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import net_amount


def sold_lines(order_lines: DataFrame, orders: DataFrame,
               order_cols: tuple[str, ...] = ("customer_id", "order_date",
                                              "region_code")) -> DataFrame:
    """Lines joined to their order (inner), with the net amount.

    Orphan lines drop out here. Both inputs are hash-partitioned on
    order_id, so the join adds no shuffle.
    """
    return (order_lines.join(orders.select("order_id", *order_cols), "order_id")
            .withColumn("net", net_amount()))


def with_net(lines: DataFrame) -> DataFrame:
    return lines.withColumn("net", net_amount())


def baskets(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of bought lines of existing orders.

    A line counts when its quantity is above zero; a product counts once per
    order however many lines carry it. Lines meet their orders in the partitions
    they were dealt into. A semi-join would run before lines are dealt out, in
    tasks that grow with the tables.
    """
    bought = order_lines.filter(F.col("quantity") > 0).select("order_id", "product_id")
    return (bought.join(orders.select("order_id"), "order_id")
            .dropDuplicates(["order_id", "product_id"]))
