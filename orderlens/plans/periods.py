"""Period reports: a date range's orders, revenue, customers and top products,
compared with the equally long range just before it.

A range runs from ``start`` 00:00 inclusive to ``end`` + 1 day 00:00
exclusive (``include_end_day=False`` stops at ``end`` 00:00). Only orders
with a line count: lines join orders (inner), so orphan lines drop out and
orders without lines are not counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (gross_amount, money, parse_iso_date,
                                 percent_change, strip_outer_space)
from orderlens.operators import top_k_per_group
from orderlens.plans.common import sold_lines
from orderlens.session import checkpoint_dir

REPORT_TYPES = ("daily", "weekly", "monthly")
GRAIN_UNITS = {"daily": "day", "weekly": "week", "monthly": "month"}


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def previous_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """The equally long range that ends the day before ``start``."""
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"end {e} lies before start {s}")
    prev_end = s - dt.timedelta(days=1)
    return prev_end - (e - s), prev_end


def _bounds(start, end, include_end_day: bool) -> tuple[Column, Column]:
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"end {e} lies before start {s}")
    hi = e + dt.timedelta(days=1) if include_end_day else e
    lo_ts = F.lit(dt.datetime.combine(s, dt.time())).cast("timestamp_ntz")
    hi_ts = F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz")
    return lo_ts, hi_ts


def _orders_between(orders: DataFrame, lo: Column, hi: Column) -> DataFrame:
    return orders.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi))


def order_facts(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order with a line: customer, date, net value, line count.

    Summed inside the order_id partitions that the join created.
    """
    return (sold_lines(order_lines, orders, ("customer_id", "order_date"))
            .groupBy("order_id", "customer_id", "order_date")
            .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("lines")))


def _summary(facts: DataFrame) -> DataFrame:
    agg = facts.agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("net").alias("_net"),
                    F.count_distinct("customer_id").alias("customers"))
    return agg.select("orders",
                      F.when(F.col("orders") == 0, F.lit(0))
                      .otherwise(F.col("_net")).alias("_net"),
                      "customers")


def period_summary(order_lines: DataFrame, orders: DataFrame, start, end,
                   include_end_day: bool = True) -> DataFrame:
    """Orders with a line, net revenue and distinct customers in the range."""
    lo, hi = _bounds(start, end, include_end_day)
    facts = order_facts(order_lines, _orders_between(orders, lo, hi))
    return _summary(facts).select("orders", money("_net").alias("revenue"),
                                  "customers")


def previous_period_summary(order_lines: DataFrame, orders: DataFrame,
                            start, end) -> DataFrame:
    """The period summary of the preceding equally long range."""
    prev_start, prev_end = previous_range(start, end)
    summary = period_summary(order_lines, orders, prev_start, prev_end)
    return summary.select(F.lit(prev_start).alias("prev_start"),
                          F.lit(prev_end).alias("prev_end"), "*")


def period_comparison(order_lines: DataFrame, orders: DataFrame,
                      start, end) -> DataFrame:
    """The range's figures and the revenue change against the preceding range.

    Both ranges are read in one filtered scan and aggregated together.
    """
    prev_start, prev_end = previous_range(start, end)
    lo, hi = _bounds(prev_start, end, True)
    current_lo, _ = _bounds(start, end, True)
    facts = order_facts(order_lines, _orders_between(orders, lo, hi))
    cur = F.col("order_date") >= current_lo
    agg = facts.agg(
        F.count_if(cur).alias("orders"),
        F.sum(F.when(cur, F.col("net"))).alias("_net"),
        F.count_distinct(F.when(cur, F.col("customer_id"))).alias("customers"),
        F.count_if(~cur).alias("_prev_orders"),
        F.sum(F.when(~cur, F.col("net"))).alias("_prev_net"))
    revenue = money(F.when(F.col("orders") == 0, F.lit(0)).otherwise(F.col("_net")))
    prev_revenue = money(F.when(F.col("_prev_orders") == 0, F.lit(0))
                         .otherwise(F.col("_prev_net")))
    return agg.select(
        F.col("orders").cast("long").alias("orders"), revenue.alias("revenue"),
        "customers", F.lit(prev_start).alias("prev_start"),
        F.lit(prev_end).alias("prev_end"), prev_revenue.alias("prev_revenue"),
        percent_change(revenue, prev_revenue).alias("revenue_change_percent"))


def period_top_products(order_lines: DataFrame, orders: DataFrame,
                        products: DataFrame, start, end,
                        include_end_day: bool = True, n: int = 3) -> DataFrame:
    """The n clean product names with the highest gross revenue in the range."""
    lo, hi = _bounds(start, end, include_end_day)
    lines = (order_lines.join(_orders_between(orders, lo, hi).select("order_id"),
                              "order_id")
             .groupBy("product_id").agg(F.sum(gross_amount()).alias("gross")))
    per_name = (lines.join(products.select("product_id", "product_name"), "product_id")
                .groupBy("product_name").agg(F.sum("gross").alias("gross")))
    order = [F.col("gross").desc_nulls_last(), F.col("product_name").asc_nulls_last()]
    top = per_name.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("rank"),
                      "product_name", money("gross").alias("gross_revenue"))


def _unit_interval(grain: str) -> str:
    return {"daily": "1 day", "weekly": "1 week", "monthly": "1 month"}[grain]


def periodic_report(order_lines: DataFrame, orders: DataFrame, grain: str,
                    start, end) -> DataFrame:
    """Figures for every calendar day, week (from Monday) or month of a range.

    Each bucket is compared with the bucket just before it, which is also
    computed when it lies before the range.
    """
    grain = grain.strip().lower()
    if grain not in GRAIN_UNITS:
        raise ValueError(f"unknown grain {grain!r}")
    unit = GRAIN_UNITS[grain]
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"end {e} lies before start {s}")
    step = F.expr(f"INTERVAL {_unit_interval(grain)}")
    first = F.to_date(F.date_trunc(unit, F.lit(s)))
    last = F.to_date(F.date_trunc(unit, F.lit(e)))
    spark = orders.sparkSession
    calendar = (spark.range(1)
                .select(F.explode(F.sequence(first, last, step)).alias("period_start")))
    lo = F.to_date(F.date_trunc(unit, F.lit(s)) - step).cast("timestamp_ntz")
    hi = (F.to_date(F.date_trunc(unit, F.lit(e))) + step).cast("timestamp_ntz")
    facts = order_facts(order_lines, _orders_between(orders, lo, hi))
    per_bucket = (facts.groupBy(F.to_date(F.date_trunc(unit, "order_date"))
                                .alias("_bucket"))
                  .agg(F.count(F.lit(1)).alias("_orders"), F.sum("net").alias("_net"),
                       F.count_distinct("customer_id").alias("_customers")))
    # Each bucket's row stands for itself and for the one before the next bucket.
    ends = F.array(F.struct(F.col("_bucket").alias("period_start"), F.lit(True).alias("_own")),
                   F.struct(F.to_date(F.col("_bucket") + step).alias("period_start"),
                            F.lit(False).alias("_own")))
    own = F.col("_own")
    both = (per_bucket.select(F.explode(ends).alias("_end"), "*").select("_end.*", "_orders", "_net", "_customers")
            .groupBy("period_start")
            .agg(*[F.max(F.when(own, F.col(c))).alias(c) for c in ("_orders", "_net", "_customers")],
                 F.max(F.when(~own, F.col("_orders"))).alias("_p_orders"),
                 F.max(F.when(~own, F.col("_net"))).alias("_p_net")))
    joined = calendar.join(both, "period_start", "left")
    revenue = money(F.when(F.coalesce("_orders", F.lit(0)) == 0, F.lit(0))
                    .otherwise(F.col("_net")))
    prev_revenue = money(F.when(F.coalesce("_p_orders", F.lit(0)) == 0, F.lit(0))
                         .otherwise(F.col("_p_net")))
    return joined.select(
        "period_start", F.coalesce("_orders", F.lit(0)).cast("long").alias("orders"),
        revenue.alias("revenue"),
        F.coalesce("_customers", F.lit(0)).cast("long").alias("customers"),
        percent_change(revenue, prev_revenue).alias("change_percent"))


def report_request_validation(requests: DataFrame) -> DataFrame:
    """Check each requested report: known type and a valid, ordered range."""
    report_type = F.lower(strip_outer_space("report_type"))
    start = parse_iso_date("start_date")
    end = parse_iso_date("end_date")
    checked = requests.select("request_id", report_type.alias("report_type"),
                              start.alias("start_date"), end.alias("end_date"))
    reason = (F.when(~F.coalesce(F.col("report_type").isin(*REPORT_TYPES), F.lit(False)),
                     "bad_type")
              .when(F.col("start_date").isNull() | F.col("end_date").isNull(), "bad_date")
              .when(F.col("end_date") < F.col("start_date"), "end_before_start"))
    return checked.select("request_id", "report_type", "start_date", "end_date",
                          reason.isNull().alias("valid"), reason.alias("reason"))


# grouping_id of the two grouping sets over (day, order_id, customer_id,
# product_id): a set bit marks a column that is not grouped.
_ORDER_SET = 0b0001
_PRODUCT_SET = 0b0110


def period_report_requests(requests: DataFrame, order_lines: DataFrame,
                           orders: DataFrame, products: DataFrame,
                           top_n: int = 3) -> DataFrame:
    """Answer every valid report request; invalid ones get null figures.

    Requests are expanded to their days (current and preceding range) and
    equi-joined on the day with daily figures, so all requests are answered by
    one distributed job, however many there are. The lines are read once.
    """
    checked = report_request_validation(requests)
    valid = checked.filter("valid").select(
        "request_id", "start_date", "end_date",
        F.date_sub("start_date", 1).alias("prev_end"))
    valid = valid.withColumn(
        "prev_start",
        F.date_sub("prev_end", F.datediff("end_date", "start_date")))
    days = valid.select(
        "request_id", "start_date",
        F.explode(F.sequence("prev_start", "end_date")).alias("day"))
    days = days.withColumn("_current", F.col("day") >= F.col("start_date"))

    # One pass over the lines of the days asked for (one row per calendar day
    # at most, so they can be sent to every task): per order and per product,
    # as two grouping sets of a single aggregate, checkpointed for both uses.
    checkpoint_dir(orders.sparkSession)
    asked = F.broadcast(days.select("day").distinct())
    dated = (orders.withColumn("day", F.to_date("order_date")).join(asked, "day", "left_semi"))
    sold = (sold_lines(order_lines, dated, ("customer_id", "day"))
            .withColumn("gross", gross_amount()))
    facts = (sold.groupingSets([["day", "order_id", "customer_id"], ["day", "product_id"]],
                               "day", "order_id", "customer_id", "product_id")
             .agg(F.sum("net").alias("net"), F.sum("gross").alias("gross"),
                  F.grouping_id().alias("_set"))
             .checkpoint(eager=True))
    per_customer = (facts.filter(F.col("_set") == _ORDER_SET).groupBy("day", "customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"), F.sum("net").alias("_net"))
                    .checkpoint(eager=True))
    per_day = per_customer.groupBy("day").agg(F.sum("_orders").alias("_orders"),
                                              F.sum("_net").alias("_net"))
    cur = F.col("_current")
    sums = (days.join(per_day, "day")
            .groupBy("request_id")
            .agg(F.sum(F.when(cur, F.col("_orders"))).alias("_c_orders"),
                 F.sum(F.when(cur, F.col("_net"))).alias("_c_net"),
                 F.sum(F.when(~cur, F.col("_orders"))).alias("_p_orders"),
                 F.sum(F.when(~cur, F.col("_net"))).alias("_p_net")))

    # A range counts a customer on their first day in it: the day whose previous
    # order day lies before the range. Days are first counted by previous day,
    # so what meets the requests does not grow with the customers.
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    newcomers = (per_customer.filter(F.col("customer_id").isNotNull())
                 .withColumn("_before", before)
                 .groupBy("day", "_before").agg(F.count(F.lit(1)).alias("_n")))
    counted = (days.filter(cur).join(newcomers, "day")
               .filter(F.col("_before").isNull() | (F.col("_before") < F.col("start_date")))
               .groupBy("request_id").agg(F.sum("_n").alias("_c_customers")))
    stats = sums.join(counted, "request_id", "left")

    gross_per_day = (facts.filter(F.col("_set") == _PRODUCT_SET)
                     .select("day", "product_id", "gross")
                     .join(products.select("product_id", "product_name"), "product_id")
                     .groupBy("day", "product_name").agg(F.sum("gross").alias("gross")))
    per_name = (days.filter(cur).join(gross_per_day, "day")
                .groupBy("request_id", "product_name").agg(F.sum("gross").alias("gross")))
    top = top_k_per_group(per_name, ["request_id"],
                          [F.col("gross").desc_nulls_last(),
                           F.col("product_name").asc_nulls_last()], top_n)
    tops = top.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_name"))).alias("_top"))

    out = (checked.join(valid.select("request_id", "prev_start", "prev_end"),
                        "request_id", "left")
           .join(stats, "request_id", "left")
           .join(tops, "request_id", "left"))
    ok = F.col("valid")
    c_orders = F.coalesce(F.col("_c_orders"), F.lit(0))
    p_orders = F.coalesce(F.col("_p_orders"), F.lit(0))
    revenue = money(F.when(c_orders == 0, F.lit(0)).otherwise(F.col("_c_net")))
    prev_revenue = money(F.when(p_orders == 0, F.lit(0)).otherwise(F.col("_p_net")))
    no_names = F.array().cast("array<string>")
    names = F.coalesce(F.transform("_top", lambda r: r["product_name"]), no_names)
    return out.select(
        "request_id", "valid",
        "report_type", "start_date", "end_date",
        F.when(ok, c_orders).cast("long").alias("orders"),
        F.when(ok, revenue).alias("revenue"),
        F.when(ok, F.coalesce("_c_customers", F.lit(0))).cast("long").alias("customers"),
        F.when(ok, F.col("prev_start")).alias("prev_start"),
        F.when(ok, F.col("prev_end")).alias("prev_end"),
        F.when(ok, prev_revenue).alias("prev_revenue"),
        F.when(ok, percent_change(revenue, prev_revenue)).alias("revenue_change_percent"),
        F.when(ok, names).alias("top_products"))
