"""Customer analyses: value, tiers, churn risk, cohorts, profiles.

Customer 1 (and in general any customer) may place a large share of all
orders, so per-customer work is done with partial aggregates, and windows
are never keyed on the customer alone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import (exact_money, is_valid_email, moment, money, month_text,
                                 ratio, tile_of_position)
from orderlens.operators import (previous_in_order, with_global_position,
                                 with_global_running_sum)
from orderlens.plans.common import sold_lines
from orderlens.session import checkpoint_dir

TIER_LABELS = ["Platinum", "Gold", "Silver", "Bronze"]


def customer_net(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer with a joined line: the exact sum of net (null if all null)."""
    known = orders.filter(F.col("customer_id").isNotNull())
    return (sold_lines(order_lines, known, ("customer_id",))
            .groupBy("customer_id")
            .agg(exact_money(F.sum("net")).alias("total_value")))


def top_customers(order_lines: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest rounded net total, ties by lower id."""
    totals = (customer_net(order_lines, orders)
              .filter(F.col("total_value").isNotNull())
              .select("customer_id", money("total_value").alias("total_value")))
    return totals.orderBy(F.desc("total_value"), F.asc("customer_id")).limit(n)


def never_delivered_customers(orders: DataFrame) -> DataFrame:
    """Customers with orders, none of which has the status 'DELIVERED'."""
    delivered = F.max((F.col("status") == "DELIVERED").cast("int"))
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(delivered.alias("_delivered"))
            .filter(F.col("_delivered") == 0).select("customer_id"))


# A day before every order date: the bucket of orders without a date, which
# sort first.
_NO_DAY = "0001-01-01"


def order_gap_risk(orders: DataFrame, days: float = 30,
                   partitions: int | None = None) -> DataFrame:
    """Gap to the customer's previous order and an 'At Risk' flag.

    Orders of a customer run by date (null first), then order_id. The gap
    is in fractional days. Consecutive gaps telescope, so a customer's
    average non-null gap is (latest - earliest dated order) / (dated orders
    - 1); the flag compares it exactly in seconds. Both the previous date
    and the customer's totals come from one summary row per (customer, day),
    so a customer with a large share of all orders is spread over days.
    """
    known = orders.filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    with_prev = previous_in_order(
        known, ["customer_id"], F.to_date("order_date"), ["order_date", "order_id"],
        "order_date", out="previous_order_date",
        bucket_floor=F.lit(_NO_DAY).cast("date"),
        per_key={"_dated": F.sum("_rows"), "_earliest": F.min("_first"),
                 "_latest": F.max("_last")},
        partitions=partitions)
    span = F.timestamp_diff("SECOND", F.col("_earliest"), F.col("_latest"))
    at_risk = (F.col("_dated") >= 2) & (
        span.cast("decimal(38,6)")
        > F.lit(days).cast("decimal(20,6)") * F.lit(86400)
        * (F.col("_dated") - 1).cast("decimal(20,0)"))
    gap = (F.timestamp_diff("SECOND", F.col("previous_order_date"), F.col("order_date"))
           / F.lit(86400.0))
    return with_prev.select(
        "order_id", "customer_id", "order_date", "previous_order_date",
        gap.cast("double").alias("days_gap"),
        F.when(at_risk, "At Risk").otherwise("Normal").alias("risk_flag"))


def monthly_spend_bands(order_lines: DataFrame, orders: DataFrame,
                        low: float = 5000, high: float = 10000) -> DataFrame:
    """Customers per month in the Low / Medium / High spend bands."""
    known = orders.filter(F.col("customer_id").isNotNull())
    spend = (sold_lines(order_lines, known, ("customer_id", "order_date"))
             .groupBy("customer_id", month_text("order_date").alias("month"))
             .agg(F.sum("net").alias("spend")))
    lo = F.lit(str(low)).cast("decimal(38,6)")
    hi = F.lit(str(high)).cast("decimal(38,6)")
    band = (F.when(F.col("spend") > hi, "High")
            .when(F.col("spend") >= lo, "Medium").otherwise("Low"))
    return (spend.groupBy("month", band.alias("spend_category"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


def value_tiers(totals: DataFrame, tiles: int = 4) -> DataFrame:
    """Tile and label of each customer by total_value, best first.

    Positions come from a distributed sort (``with_global_position``), not a
    single-partition ``ntile`` window.
    """
    ranked = with_global_position(
        totals, [F.col("total_value").desc_nulls_last(), F.col("customer_id").asc()],
        position="_pos", total="_n")
    tile = tile_of_position("_pos", "_n", tiles)
    labels = F.array(*[F.lit(x) for x in TIER_LABELS])
    return ranked.select(
        "*", tile.alias("quartile"),
        F.when(tile <= len(TIER_LABELS), F.element_at(labels, tile))
        .alias("quartile_label")).drop("_pos", "_n")


def customer_value_quartiles(order_lines: DataFrame, orders: DataFrame,
                             tiles: int = 4) -> DataFrame:
    """Lifetime-value tiles, best first: Platinum, Gold, Silver, Bronze."""
    return value_tiers(customer_net(order_lines, orders), tiles).select(
        "customer_id", "total_value", "quartile", "quartile_label")


# Ordering keys packed into one decimal(38,0): 18 digits for the date (null
# sorts lowest) and 20 for the id, so min / max of a single fixed-width value
# picks a line by (date, id) and Spark can aggregate it by hashing.
_ID_SHIFT = 2 ** 63
_ID_SPAN = 10 ** 20
_DATE_SHIFT = 10 ** 17


def _big(n: int) -> Column:
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def _date_then_id(date: str, ident: str, id_descending: bool = False) -> Column:
    micros = F.unix_micros(F.col(date).cast("timestamp")).cast("decimal(38,0)")
    day_part = F.coalesce(micros + _big(_DATE_SHIFT), _big(0))
    shifted = F.col(ident).cast("decimal(38,0)") + _big(_ID_SHIFT)
    if id_descending:
        shifted = _big(2 * _ID_SHIFT - 1) - shifted
    return (day_part * _big(_ID_SPAN) + shifted).cast("decimal(38,0)")


def _id_of(key: str, id_descending: bool = False) -> Column:
    shifted = F.pmod(F.col(key), _big(_ID_SPAN))
    if id_descending:
        shifted = _big(2 * _ID_SHIFT - 1) - shifted
    return (shifted - _big(_ID_SHIFT)).cast("long")


def category_shift(order_lines: DataFrame, orders: DataFrame,
                   products: DataFrame) -> DataFrame:
    """First and latest purchased category per customer, and whether it moved.

    First: the line with the smallest (order_date, product_id), null dates
    first. Latest: the greatest order_date, then the smallest product_id.
    Lines of unknown products are dropped first (a semi-join on product
    ids); one fixed-width aggregate per customer then picks both products,
    and only those two per customer are looked up for their category.
    """
    known = orders.filter(F.col("customer_id").isNotNull())
    lines = (sold_lines(order_lines, known, ("customer_id", "order_date"))
             .join(products.select("product_id"), "product_id", "left_semi"))
    picked = lines.groupBy("customer_id").agg(
        F.min(_date_then_id("order_date", "product_id")).alias("_first"),
        F.max(_date_then_id("order_date", "product_id", id_descending=True))
        .alias("_last"))
    ends = picked.select(
        "customer_id",
        _id_of("_first").alias("_first_product"),
        _id_of("_last", id_descending=True).alias("_last_product"))
    categories = products.select("product_id", "category")
    first = categories.select(F.col("product_id").alias("_first_product"),
                              F.col("category").alias("first_category"))
    last = categories.select(F.col("product_id").alias("_last_product"),
                             F.col("category").alias("last_category"))
    named = (ends.join(first, "_first_product", "left")
             .join(last, "_last_product", "left"))
    moved = (F.col("first_category").isNotNull() & F.col("last_category").isNotNull()
             & (F.col("first_category") != F.col("last_category")))
    return named.select("customer_id", "first_category", "last_category",
                        F.when(moved, "Yes").otherwise("No").alias("category_shift"))


def revenue_concentration(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Cumulative revenue share by customer, best customer first.

    Customers with equal revenue share one cumulative figure (a RANGE
    frame), so revenues are first collapsed to one row per distinct value;
    the running sum over those values is distributed. The per-customer
    revenues are checkpointed because both the running sum and the final
    join read them.
    """
    checkpoint_dir(orders.sparkSession)
    revenue = (customer_net(order_lines, orders)
               .filter(F.col("total_value").isNotNull())
               .withColumnRenamed("total_value", "revenue")
               .checkpoint(eager=True))
    per_value = revenue.groupBy(F.col("revenue").alias("_value")).agg(
        F.sum("revenue").alias("_value_sum"))
    running = with_global_running_sum(
        per_value, [F.col("_value").desc()], "_value_sum",
        running="_cumulative", total="_total")
    joined = revenue.join(running, F.col("revenue") == F.col("_value"))
    cumulative = exact_money("_cumulative")
    percent = ratio(cumulative * 100, "_total", 2)
    return joined.select("customer_id", "revenue",
                         cumulative.alias("cumulative_revenue"),
                         percent.alias("cumulative_percent"))


def cohort_retention(customers: DataFrame, orders: DataFrame,
                     horizon: int = 3) -> DataFrame:
    """Share of each registration-month cohort ordering in months 0..horizon.

    Orders are first reduced to distinct (customer, order month), which is
    what the join to customers needs.
    """
    registered = customers.filter(F.col("registration_date").isNotNull()).select(
        "customer_id",
        month_text("registration_date").alias("cohort_month"),
        (F.year("registration_date") * 12 + F.month("registration_date"))
        .alias("_reg_index"))
    sizes = registered.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("total_customers"))
    active_months = (orders.filter(F.col("customer_id").isNotNull()
                                   & F.col("order_date").isNotNull())
                     .select("customer_id",
                             (F.year("order_date") * 12 + F.month("order_date"))
                             .alias("_order_index"))
                     .distinct())
    month_number = (F.col("_order_index") - F.col("_reg_index")).cast("int")
    active = (active_months.join(registered, "customer_id")
              .select("cohort_month", month_number.alias("month_number"))
              .filter(F.col("month_number").between(0, horizon))
              .groupBy("cohort_month", "month_number")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_number", "active_customers",
                    "total_customers",
                    ratio(F.col("active_customers") * 100, "total_customers", 2)
                    .alias("retention_rate")))


def revenue_by_customer_type(customers: DataFrame, order_lines: DataFrame,
                             orders: DataFrame) -> DataFrame:
    """Net revenue, orders and customers per customer type.

    Lines reduce to one row per order inside the order partitions, orders to
    one row per customer, and only then meet the customer table, so no
    distinct count is needed.
    """
    known = orders.filter(F.col("customer_id").isNotNull())
    per_order = (sold_lines(order_lines, known, ("customer_id",))
                 .groupBy("order_id", "customer_id")
                 .agg(F.sum("net").alias("net")))
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    by_type = (per_customer.join(customers.select("customer_id", "customer_type"),
                                 "customer_id")
               .groupBy("customer_type")
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.sum("orders").alias("orders"), F.sum("net").alias("net")))
    return by_type.select("customer_type", "customers",
                          F.col("orders").cast("long").alias("orders"),
                          money("net").alias("revenue"))


def repeat_purchase_rate(orders: DataFrame, days: int = 90) -> DataFrame:
    """Share of customers, by month of first order, ordering again in time.

    With each dated order's predecessor (by date, then order_id), a date
    that exceeds its predecessor's is a new distinct date, and the smallest
    such date is the customer's second distinct order date. So one
    fixed-width aggregate per customer decides, with no per-row join on the
    customer.
    """
    dated = orders.filter(F.col("customer_id").isNotNull()
                          & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    steps = previous_in_order(dated, ["customer_id"], F.to_date("order_date"),
                              ["order_date", "order_id"], "order_date", out="_prev",
                              bucket_floor=F.lit(_NO_DAY).cast("date"))
    rises = F.col("order_date") > F.col("_prev")
    per_customer = steps.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"),
        F.min(F.when(rises, F.col("order_date"))).alias("_second"))
    window_end = F.col("_first") + F.make_dt_interval(secs=F.lit(days * 86400))
    repeats = F.col("_second").isNotNull() & (F.col("_second") <= window_end)
    return (per_customer.groupBy(month_text("_first").alias("first_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(repeats).alias("repeaters"))
            .withColumn("repeat_rate", ratio("repeaters", "customers", 4)))


def rfm_segments(order_lines: DataFrame, orders: DataFrame,
                 as_of: str | Column | None = None) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5, and the segment.

    Each measure sorts customers best first (most recent, most orders,
    highest spend), ties by customer_id, and cuts them into five groups
    whose sizes differ by at most one, larger first; the first group scores
    5. Every sort is distributed.
    """
    cutoff = moment(as_of)
    eligible = orders.filter(F.col("customer_id").isNotNull()
                             & (F.col("order_date") <= cutoff))
    per_order = (eligible.select("order_id", "customer_id", "order_date")
                 .join(sold_lines(order_lines, eligible, ())
                       .groupBy("order_id").agg(F.sum("net").alias("net")),
                       "order_id", "left"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.datediff(F.to_date(cutoff), F.to_date(F.max("order_date")))
        .cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        exact_money(F.coalesce(F.sum("net"), F.lit(0))).alias("monetary"))
    checkpoint_dir(orders.sparkSession)
    scored = per_customer.checkpoint(eager=True)
    for measure, source, best_first in (("r_score", "recency_days", F.asc),
                                        ("f_score", "frequency", F.desc),
                                        ("m_score", "monetary", F.desc)):
        positions = with_global_position(
            scored.select("customer_id", source),
            [best_first(source), F.col("customer_id").asc()],
            position="_pos", total="_n")
        score = (F.lit(6) - tile_of_position("_pos", "_n", 5)).cast("int")
        scored = scored.join(positions.select("customer_id", score.alias(measure)),
                             "customer_id")
    segment = F.concat(*[F.col(c).cast("string")
                         for c in ("r_score", "f_score", "m_score")])
    return scored.withColumn("segment", segment)


def customer_summary(customers: DataFrame, order_lines: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """One profile row per customer of the customer table.

    Line figures per customer are computed once; the value tiers are cut
    from the same figures.
    """
    known = orders.filter(F.col("customer_id").isNotNull())
    order_stats = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    q = F.col("quantity")
    line_stats = (sold_lines(order_lines, known, ("customer_id",))
                  .groupBy("customer_id")
                  .agg(exact_money(F.sum("net")).alias("total_value"),
                       F.sum(F.when(q < 0, -q)).alias("_returned")))
    tiered = value_tiers(line_stats)
    return (customers.select("customer_id", "email")
            .join(order_stats, "customer_id", "left")
            .join(tiered, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    "first_order_date", "last_order_date",
                    money("total_value").alias("net_value"),
                    F.coalesce("_returned", F.lit(0)).cast("long").alias("returned_units"),
                    is_valid_email("email").alias("email_valid"),
                    "quartile_label"))
