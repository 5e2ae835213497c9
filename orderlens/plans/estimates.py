"""One-pass estimates with stated error bounds, and a sampled estimate.

All of them are mergeable aggregates (HyperLogLog++, the quantile summary
behind ``percentile_approx``, a frequent-items sketch), so they run as
partial aggregates on every task and never gather a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_text, net_amount
from orderlens.plans.common import sold_lines


def approx_monthly_distinct_customers(orders: DataFrame,
                                      relative_sd: float = 0.01) -> DataFrame:
    """Exact orders and estimated distinct customers per month.

    HyperLogLog++ with a 1% standard error keeps every estimate well inside
    5% of the exact count; estimates are clamped to [1, orders], which the
    exact count always satisfies.
    """
    dated = orders.filter(F.col("customer_id").isNotNull()
                          & F.col("order_date").isNotNull())
    per_month = dated.groupBy(month_text("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", relative_sd).alias("_estimate"))
    return per_month.select(
        "month", "orders",
        F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("orders"))
        .cast("long").alias("customers"))


def approx_order_value_percentiles(order_lines: DataFrame, orders: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of net order value per region.

    ``accuracy`` 10000 bounds the rank error by 0.01% of the orders.
    """
    values = (sold_lines(order_lines, orders, ("region_code",))
              .groupBy("order_id", "region_code").agg(F.sum("net").alias("value"))
              .filter(F.col("value").isNotNull()))
    quantiles = F.percentile_approx(F.col("value").cast("double"),
                                    [0.5, 0.9, 0.99], accuracy)
    per_region = values.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("orders"), quantiles.alias("_q"))
    return per_region.select("region_code", "orders",
                             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                             F.col("_q")[2].alias("p99"))


def approx_top_products(lines: DataFrame, k: int = 20,
                        tracked: int = 10000) -> DataFrame:
    """The k products on most lines, from one frequent-items sketch.

    The sketch tracks ``tracked`` items; its count error stays below about
    3.5 / tracked of all lines, far inside 0.1%.
    """
    top = lines.agg(F.expr(f"approx_top_k(product_id, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("long").alias("product_id"),
        F.col("t.count").cast("long").alias("estimated_lines"))


SAMPLING_SCALE = 1_000_000


def sampled_category_revenue(raw_items: DataFrame, products: DataFrame,
                             fraction: float = 0.1, seed: int = 7,
                             z: float = 1.96) -> DataFrame:
    """Net revenue per category estimated from a Bernoulli sample of lines.

    Each line is kept with probability ``fraction``, decided by a seeded
    hash of its item_id: copies of a line are kept or dropped together, so
    the sample is drawn before repeated lines are removed and only the
    sample is shuffled. The Horvitz-Thompson estimate is sum(net) / fraction
    with variance (1 - f) / f^2 * sum(net^2), giving a normal confidence
    interval at ``z`` standard errors. Lines with a null net are left out of
    the sums.
    """
    draw = F.pmod(F.xxhash64(F.col("item_id"), F.lit(seed)), F.lit(SAMPLING_SCALE))
    sample = (raw_items.filter(draw < F.lit(int(fraction * SAMPLING_SCALE)))
              .dropDuplicates(["item_id"])
              .withColumn("net", net_amount().cast("double"))
              .join(products.select("product_id", "category"), "product_id"))
    f = float(fraction)
    per_category = sample.groupBy("category").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum("net").alias("_sum"), F.sum(F.col("net") * F.col("net")).alias("_sq"))
    estimate = F.col("_sum") / F.lit(f)
    stderr = F.sqrt(F.col("_sq") * F.lit((1.0 - f) / (f * f)))
    return per_category.select(
        "category", "sampled_lines", F.lit(f).alias("fraction"),
        estimate.alias("estimated_revenue"),
        (estimate - F.lit(z) * stderr).alias("ci_low"),
        (estimate + F.lit(z) * stderr).alias("ci_high"))
