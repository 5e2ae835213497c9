"""Revenue over time, region and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (exact_money, gross_amount, moment, money, month_text,
                                 net_amount, percent_change, ratio)
from orderlens.plans.common import sold_lines
from orderlens.session import checkpoint_dir


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per product category over all lines, orphans included.

    Lines are summed per product first (a partial aggregate absorbs hot
    products), so the join to products sees one row per product.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum(net_amount()).alias("net")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(money(F.sum("net")).alias("revenue")))


def monthly_order_counts(orders: DataFrame, as_of: str | Column | None = None,
                         months: int = 12) -> DataFrame:
    """Orders per 'yyyy-MM' from midnight ``months`` months before as_of.

    No upper bound: later and future-dated orders count.
    """
    cutoff = F.add_months(F.to_date(moment(as_of)), -months).cast("timestamp_ntz")
    return (orders.filter(F.col("order_date") >= cutoff)
            .groupBy(month_text("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def regional_running_revenue(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily net revenue per region and its running total over the days.

    Days are aggregated first, so the running-total window only sees one
    row per region and day.
    """
    daily = (sold_lines(order_lines, orders, ("order_date", "region_code"))
             .groupBy("region_code", F.to_date("order_date").alias("order_date"))
             .agg(exact_money(F.sum("net")).alias("daily_revenue")))
    running = (Window.partitionBy("region_code")
               .orderBy(F.col("order_date").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(
        "running_total", exact_money(F.sum("daily_revenue").over(running)))


def yoy_revenue(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly net revenue against the same month of the previous year."""
    monthly = (sold_lines(order_lines, orders, ("order_date",))
               .groupBy(F.date_format("order_date", "yyyy").alias("year"),
                        F.date_format("order_date", "MM").alias("month"))
               .agg(exact_money(F.sum("net")).alias("revenue")))
    # Each month's row stands for itself and for the year before the next one.
    roles = F.array(
        F.struct("year", F.col("revenue"), F.lit(None).cast("decimal(38,6)").alias("previous"),
                 F.lit(True).alias("own")),
        F.struct(F.lpad((F.col("year").cast("int") + 1).cast("string"), 4, "0").alias("year"),
                 F.lit(None).cast("decimal(38,6)").alias("revenue"), F.col("revenue").alias("previous"),
                 F.lit(False).alias("own")))
    both = (monthly.select("month", F.explode(roles).alias("_role")).select("month", "_role.*")
            .filter("own OR year IS NOT NULL")
            .groupBy("year", "month")
            .agg(F.max("revenue").alias("revenue"), F.max("previous").alias("prev_year_revenue"),
                 F.max("own").alias("own")))
    return both.filter("own").select(
        "year", "month", "revenue", "prev_year_revenue",
        percent_change("revenue", "prev_year_revenue").alias("yoy_growth_percent"))


def monthly_average_order_value(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, net revenue and average net order value per month.

    Order values are summed inside the order_id partitions the join already
    created, so only one row per order reaches the monthly aggregate.
    """
    per_order = (sold_lines(order_lines, orders, ("order_date",))
                 .groupBy("order_id", "order_date")
                 .agg(F.sum("net").alias("value"))
                 .filter(F.col("value").isNotNull()))
    monthly = (per_order.groupBy(month_text("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("value").alias("_revenue")))
    return monthly.select(
        "month", "orders", money("_revenue").alias("revenue"),
        money(F.col("_revenue").cast("decimal(30,6)")
              / F.col("orders").cast("decimal(20,0)")).alias("average_order_value"))


def revenue_rollup(order_lines: DataFrame, orders: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Net revenue by month, region and category with every prefix subtotal.

    Lines are reduced to one row per (month, region, product) before the
    product join, and to one row per (month, region, category) before the
    rollup, whose Expand then multiplies only those few rows.
    """
    lines = sold_lines(order_lines, orders, ("order_date", "region_code"))
    by_product = (lines.groupBy(month_text("order_date").alias("month"),
                                "region_code", "product_id")
                  .agg(F.sum("net").alias("net"),
                       F.count(F.lit(1)).alias("lines")))
    by_category = (by_product.join(products.select("product_id", "category"),
                                   "product_id")
                   .groupBy("month", "region_code", "category")
                   .agg(F.sum("net").alias("net"), F.sum("lines").alias("lines")))
    rolled = (by_category.rollup("month", "region_code", "category")
              .agg(F.sum("net").alias("net"), F.sum("lines").alias("lines"),
                   F.grouping_id().alias("_gid")))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "month", "region_code", "category",
                         money("net").alias("revenue"),
                         F.col("lines").cast("long").alias("line_count"))


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Orders per month and exported status, with the status's share."""
    counts = (orders.groupBy(month_text("order_date").alias("month"), "status")
              .agg(F.count(F.lit(1)).alias("order_count")))
    month_total = F.sum("order_count").over(Window.partitionBy("month"))
    return counts.withColumn("share", ratio("order_count", month_total, 4))


def order_line_facts(order_lines: DataFrame, unkeyed_lines: DataFrame,
                     orders: DataFrame, products: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Every clean order line once, with its order, product and customer.

    Left joins keep orphan lines, unknown products and unknown customers
    (their attributes are null). Lines with an order_id meet their order in
    the order_id partitions they already have; lines without one skip that
    join. Net and gross amounts are exact. This is the line-level fact table
    behind the reports.
    """
    order_cols = ["customer_id", "order_date", "status", "region_code"]
    keyed = order_lines.join(orders.select("order_id", *order_cols), "order_id", "left")
    unkeyed = unkeyed_lines.select(
        "*", *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in order_cols])
    facts = (keyed.unionByName(unkeyed)
             .join(products.select("product_id", "product_name", "category"),
                   "product_id", "left")
             .join(customers.select("customer_id", "customer_type"), "customer_id", "left"))
    return facts.select(
        "item_id", "order_id", "product_id", "customer_id", "order_date", "status",
        "region_code", "product_name", "category", "customer_type", "quantity",
        "unit_price", "discount_percent",
        exact_money(gross_amount()).alias("gross"), exact_money(net_amount()).alias("net"))


MOVEMENTS = ("new", "reactivated", "lost", "less", "same_or_more", "no_customer")


def monthly_revenue_bridge(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month's change in net revenue, by what its customers did.

    One row per customer and active month tells both how the customer moved in
    that month and, if the next one is missing, what was lost in it. Orders
    without a customer change the revenue by their own difference.
    """
    month = F.to_date(F.trunc("order_date", "month"))
    spend = (sold_lines(order_lines, orders.filter(F.col("order_date").isNotNull()),
                        ("customer_id", "order_date"))
             .groupBy("customer_id", month.alias("month"))
             .agg(exact_money(F.coalesce(F.sum("net"), F.lit(0))).alias("spend")))
    checkpoint_dir(orders.sparkSession)
    spend = spend.checkpoint()
    first, last = (F.lit(x).cast("date") for x in spend.agg(F.min("month"), F.max("month")).first())

    own = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.add_months("month", -1), F.add_months("month", 1)
    stayed = F.col("_previous") == before
    gain = F.col("spend") - F.when(stayed, F.col("_spent")).otherwise(0)
    moved = (F.when(F.col("_previous").isNull(), "new").when(~stayed, "reactivated")
             .when(F.col("spend") < F.col("_spent"), "less").otherwise("same_or_more"))

    def row(at: Column, movement: Column, customers: int, change: Column) -> Column:
        return F.struct(at.alias("month"), movement.alias("movement"),
                        F.lit(customers).cast("long").alias("customers"),
                        exact_money(change).alias("revenue_change"))

    left = F.coalesce(F.col("_next") != after, F.lit(True))
    known = (spend.filter(F.col("customer_id").isNotNull())
             .withColumn("_previous", F.lag("month").over(own)).withColumn("_spent", F.lag("spend").over(own))
             .withColumn("_next", F.lead("month").over(own))
             .select(F.explode(F.array(
                 row(F.col("month"), moved, 1, gain),
                 F.when(left, row(after, F.lit("lost"), 1, -F.col("spend"))))).alias("_r")))
    unknown = (spend.filter(F.col("customer_id").isNull())
               .select(F.explode(F.array(
                   row(F.col("month"), F.lit("no_customer"), 0, F.col("spend")),
                   row(after, F.lit("no_customer"), 0, -F.col("spend")))).alias("_r")))
    every = (orders.sparkSession.range(1)
             .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
             .select("month", F.explode(F.array(*map(F.lit, MOVEMENTS))).alias("movement"))
             .select("month", "movement", F.lit(0).cast("long").alias("customers"),
                     exact_money(F.lit(0)).alias("revenue_change")))
    rows = known.union(unknown).filter(F.col("_r").isNotNull()).select("_r.*").filter(F.col("month") <= last)
    return (rows.unionByName(every).groupBy(month_text("month").alias("month"), "movement")
            .agg(F.sum("customers").alias("customers"),
                 exact_money(F.sum("revenue_change")).alias("revenue_change")))
