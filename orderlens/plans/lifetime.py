"""What each customer is expected to order over the next year.

Every customer orders at a rate of their own, estimated from the orders after
their first one and drawn towards a common rate while there are few of them.
The longer a customer has been silent, measured in their own usual gaps, the
less is expected. The parameters are fitted on the past: they are those
that best predict the last year before the report from what came before it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_money, moment, net_amount
from orderlens.session import checkpoint_dir


class OrderRate(NamedTuple):
    """Orders and days every customer is taken to have besides their own, how
    much is lost per usual gap of silence, and since when orders are counted:
    after a customer's first one, or from the shop's first one on, for shops
    whose customers had mostly joined before."""

    orders: float = 0.5
    days: float = 180.0
    silence: float = 0.0
    from_first_order: bool = True

    def expected(self, order_count: Column, since_first: Column, since_last: Column,
                 since_opening: Column, horizon_days: int) -> Column:
        """Orders in the next ``horizon_days``."""
        rate = ((order_count - 1 + self.orders) / (since_first + self.days) if self.from_first_order
                else (order_count + self.orders) / (since_opening + self.days))
        return rate * horizon_days / (1 + self.silence * rate * since_last)


#: Parameters that are tried: first the common rate, then the effect of silence.
COMMON_RATES = [OrderRate(orders, days, 0.0, first) for orders in (0.25, 0.5, 1.0, 2.0, 4.0)
                for days in (30.0, 90.0, 180.0, 365.0, 730.0) for first in (True, False)]
SILENCES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)


def _days(start: str | Column, end: Column) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    return F.timestamp_diff("SECOND", start, end) / F.lit(86400.0)


def _best(past: DataFrame, choices: list[OrderRate], opening: Column, cut: Column,
          horizon_days: int) -> OrderRate:
    """The choice under which the orders placed after ``cut`` are likeliest, each
    customer's being Poisson-distributed. One aggregate compares all."""
    losses = []
    for i, choice in enumerate(choices):
        expected = choice.expected(F.col("past_count"), _days("first_at", cut),
                                   _days("past_last_at", cut), _days(opening, cut), horizon_days)
        losses.append(F.avg(expected - F.col("later_count") * F.log(expected)).alias(str(i)))
    found = past.agg(*losses).first()
    return min((loss, i, c) for i, (loss, c) in enumerate(zip(found, choices)))[2] \
        if found[0] is not None else choices[0]


def customer_lifetime_value(order_lines: DataFrame, orders: DataFrame, as_of=None,
                            horizon_days: int = 365) -> DataFrame:
    """Each customer's history up to ``as_of`` and expected orders and value in
    the ``horizon_days`` after it.

    Orders are summed in their order_id partitions and then per customer, so a
    customer with a large share of all orders is pre-aggregated. The expected
    value of an order is the customer's own average, drawn towards that of all
    customers as if by one more order.
    """
    now = moment(as_of)
    cut = now - F.expr(f"INTERVAL {horizon_days} DAYS")
    known = orders.filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= now)) \
        .select("order_id", "customer_id", "order_date")
    per_order = (known.join(order_lines, "order_id", "left")
                 .groupBy("order_id", "customer_id", "order_date")
                 .agg(F.sum(net_amount()).alias("net")))
    before = F.col("order_date") <= cut
    checkpoint_dir(orders.sparkSession)
    history = (per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("order_date").alias("first_at"),
        F.max("order_date").alias("last_at"), F.count_if(before).alias("past_count"),
        F.max(F.when(before, F.col("order_date"))).alias("past_last_at"),
        exact_money(F.coalesce(F.sum("net"), F.lit(0))).alias("net_value"))
        .withColumn("later_count", F.col("order_count") - F.col("past_count")).checkpoint())

    total = history.agg(F.sum("net_value").cast("double"), F.sum("order_count"),
                        F.min("first_at")).first()
    usual = (total[0] or 0.0) / (total[1] or 1)
    opening = F.lit(total[2]).cast("timestamp_ntz")
    past = history.filter(F.col("past_count") > 0)
    rate = _best(past, [OrderRate(), *COMMON_RATES], opening, cut, horizon_days)
    rate = _best(past, [rate._replace(silence=s) for s in SILENCES], opening, cut, horizon_days)
    value = (F.col("net_value").cast("double") + usual) / (F.col("order_count") + 1)
    return (history.select("customer_id", "order_count", _days("first_at", now).alias("days_since_first"),
                           _days("last_at", now).alias("days_since_last"), "net_value")
            .withColumn("expected_orders", rate.expected(
                F.col("order_count"), F.col("days_since_first"), F.col("days_since_last"),
                _days(opening, now), horizon_days))
            .withColumn("expected_value", F.col("expected_orders") * value))
