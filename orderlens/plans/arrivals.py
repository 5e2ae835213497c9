"""What was known when: orders and order lines by the moment they arrived.

An export's rows carry two times, when something happened (the order date) and
when the shop learned of it (the delivery that brought the row). A row that is
delivered again was known from its first arrival.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_money, moment, month_text, net_amount
from orderlens.sources.tables import order_lines, order_partitions


def first_arrival(arrivals: DataFrame, key: str) -> DataFrame:
    """The first delivery of each ``key``: key, arrived_at."""
    return arrivals.groupBy(key).agg(F.min("arrived_at").alias("arrived_at"))


def late_lines_report(raw_items: DataFrame, order_arrivals: DataFrame,
                      item_arrivals: DataFrame, hours: float = 24) -> DataFrame:
    """Order lines that arrived more than ``hours`` after their order.

    The delays say how long a stream that joins lines to orders must keep its
    state. Lines without an order, and rows without an arrival, have no delay.
    """
    keyed = raw_items.filter(F.col("order_id").isNotNull()).select("item_id", "order_id")
    lines = (keyed.join(first_arrival(item_arrivals, "item_id"), "item_id")
             .groupBy("item_id", "order_id").agg(F.min("arrived_at").alias("line_arrived_at")))
    orders = first_arrival(order_arrivals, "order_id").withColumnRenamed(
        "arrived_at", "order_arrived_at")
    delay = F.timestamp_diff("MICROSECOND", "order_arrived_at", "line_arrived_at") / F.lit(3.6e9)
    return (lines.join(orders, "order_id").withColumn("delay_hours", delay)
            .filter(F.col("delay_hours") > hours)
            .select("item_id", "order_id", "order_arrived_at", "line_arrived_at", "delay_hours"))


def known_lines(raw_items: DataFrame, orders: DataFrame, order_arrivals: DataFrame,
                item_arrivals: DataFrame) -> DataFrame:
    """Lines of existing orders: order_date, net and known_at, the moment from
    which both the line and its order had arrived (null if either never did).

    Arrivals meet the lines on item_id and the orders on order_id; repeated
    lines are removed in the order_id partitions that the join needs anyway.
    """
    lines = order_lines(raw_items.join(first_arrival(item_arrivals, "item_id"), "item_id", "left"),
                        order_partitions(order_arrivals))
    dated = (orders.select("order_id", "order_date")
             .join(first_arrival(order_arrivals, "order_id")
                   .withColumnRenamed("arrived_at", "_order_at"), "order_id", "left"))
    both = F.when(F.col("arrived_at").isNotNull() & F.col("_order_at").isNotNull(),
                  F.greatest("arrived_at", "_order_at"))
    return lines.join(dated, "order_id").select(
        "order_date", net_amount().alias("net"), both.alias("known_at"))


def _total(net: Column) -> Column:
    return exact_money(F.coalesce(F.sum(net), F.lit(0)))


def revenue_restatements(raw_items: DataFrame, orders: DataFrame, order_arrivals: DataFrame,
                         item_arrivals: DataFrame) -> DataFrame:
    """Each month's net revenue when the month closed, and with what came later.

    A month closes at midnight before the next one; what had arrived by then is
    in time.
    """
    lines = known_lines(raw_items, orders.filter(F.col("order_date").isNotNull()),
                        order_arrivals, item_arrivals)
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    in_time = F.coalesce(F.col("known_at") <= close, F.lit(False))
    return (lines.withColumn("_in_time", in_time)
            .groupBy(month_text("order_date").alias("month"))
            .agg(_total(F.when(F.col("_in_time"), F.col("net"))).alias("closing_revenue"),
                 _total(F.col("net")).alias("current_revenue"),
                 F.count_if(~F.col("_in_time")).alias("late_lines"))
            .select("month", "closing_revenue", "current_revenue",
                    exact_money(F.col("current_revenue") - F.col("closing_revenue"))
                    .alias("restatement"), "late_lines"))


def revenue_by_arrival(lines: DataFrame, since: str | datetime | Column) -> DataFrame:
    """Each order day's revenue from the ``known_lines`` known by ``since`` and
    from all of them, with the number that came later (or have no arrival)."""
    old = F.coalesce(F.col("known_at") <= moment(since), F.lit(False))
    return (lines.withColumn("_old", old).groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count_if(~F.col("_old")).alias("new_lines"),
                 F.count_if("_old").alias("old_lines"),
                 _total(F.when(F.col("_old"), F.col("net"))).alias("revenue_before"),
                 _total(F.col("net")).alias("revenue_after")))
