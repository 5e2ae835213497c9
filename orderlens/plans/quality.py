"""Data-quality checks on the raw shop tables and their summary counts.

Each check returns the offending rows. ``issues_report`` counts them all
with one aggregate per table (``count_if`` over row-level flags) plus the
anti-joins for the cross-table checks, instead of one scan per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import (is_valid_email, moment, money, net_amount,
                                 normalize_product_name, normalize_status,
                                 parse_customer_id, strip_outer_space, with_order_date)
from orderlens.sources.tables import CleanTables, by_order, order_partitions


def normalize_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Each order's raw date text next to its parsed timestamp (or null)."""
    raw = raw_orders.select("order_id",
                            F.col("order_date").alias("order_date_raw")).distinct()
    return with_order_date(raw, raw="order_date_raw", out="order_date")


def missing_customer_ids(raw_orders: DataFrame) -> DataFrame:
    """Each order's raw customer id, the typed id and whether it is missing."""
    typed = parse_customer_id("customer_id_raw")
    return (raw_orders.select("order_id", F.col("customer_id").alias("customer_id_raw"))
            .distinct()
            .select("order_id", "customer_id_raw", typed.alias("customer_id"),
                    typed.isNull().alias("missing")))


def normalize_product_names(raw_products: DataFrame) -> DataFrame:
    """Each product's raw name next to its stripped, title-cased name."""
    return raw_products.select(
        "product_id", F.col("product_name").alias("product_name_raw"),
        normalize_product_name("product_name").alias("product_name"))


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Customers whose email lacks the text@text.text shape (null included)."""
    return customers.filter(~is_valid_email("email")).select("customer_id", "email")


def orphan_order_items(order_lines: DataFrame, unkeyed_lines: DataFrame,
                       orders: DataFrame) -> DataFrame:
    """Lines whose order_id is null or names no order.

    ``order_lines`` (lines with an order_id) are already hash-partitioned on
    order_id, so the anti-join adds no shuffle of the lines; lines without an
    order_id never enter it.
    """
    cols = ["item_id", "order_id", "product_id", "quantity", "unit_price",
            "discount_percent"]
    keyed = order_lines.join(orders.select("order_id"), "order_id", "left_anti")
    return keyed.select(*cols).unionByName(unkeyed_lines.select(*cols))


def unknown_product_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is not in the catalog."""
    return (lines.join(products.select("product_id"), "product_id", "left_anti")
            .select("item_id", "order_id", "product_id"))


def orphan_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is present but names no known customer."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .join(customers.select("customer_id"), "customer_id", "left_anti")
            .select("order_id", "customer_id"))


def invalid_discounts(lines: DataFrame) -> DataFrame:
    """Lines with a discount below 0 or above 100 (both bounds are valid)."""
    d = F.col("discount_percent")
    return lines.filter((d < 0) | (d > 100)).select("item_id", "order_id",
                                                    "discount_percent")


def zero_quantity_items(lines: DataFrame) -> DataFrame:
    """Lines with quantity exactly zero."""
    return lines.filter(F.col("quantity") == 0).select(
        "item_id", "order_id", "product_id", "quantity")


def future_orders(orders: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Orders dated strictly after as_of (the run's clock by default)."""
    return orders.filter(F.col("order_date") > moment(as_of)).select(
        "order_id", "order_date")


def clean_status_events(status_log: DataFrame) -> DataFrame:
    """Status events once each, status trimmed and upper-cased.

    Copies agree on every column, so removing repeated (order_id,
    changed_at) keys is a plain distinct, aggregated by hashing.
    """
    return (status_log.select("order_id", "changed_at",
                              normalize_status("status").alias("status"))
            .distinct())


def orphan_status_events(status_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Status events whose order is unknown."""
    return (clean_status_events(status_log)
            .join(orders.select("order_id").distinct(), "order_id", "left_anti")
            .select("order_id", "changed_at", "status"))


def repeated_rows_report(raw_orders: DataFrame, raw_items: DataFrame,
                         status_log: DataFrame) -> DataFrame:
    """Rows, distinct keys, surplus copies and repeated keys per raw table."""
    def summary(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_n") > 1).alias("keys_repeated"))
    parts = [summary(raw_orders, "shop_orders", ["order_id"]),
             summary(raw_items, "shop_order_items", ["item_id"]),
             summary(status_log, "order_status_log", ["order_id", "changed_at"])]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                      "distinct_keys",
                      (F.coalesce("row_count", F.lit(0)) - F.col("distinct_keys"))
                      .alias("repeated_rows"), "keys_repeated")


ISSUE_CHECKS = [
    ("missing_customer_id", "shop_orders"),
    ("unparseable_order_date", "shop_orders"),
    ("future_order", "shop_orders"),
    ("unknown_customer", "shop_orders"),
    ("repeated_row", "shop_orders"),
    ("invalid_email", "shop_customers"),
    ("untidy_product_name", "shop_products"),
    ("orphan_order_item", "shop_order_items"),
    ("unknown_product", "shop_order_items"),
    ("invalid_discount", "shop_order_items"),
    ("zero_quantity", "shop_order_items"),
    ("repeated_row", "shop_order_items"),
]


def _stack(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.lit(table).alias("table_name"),
                 F.coalesce(F.col(c).cast("long"), F.lit(0)).alias("issue_count"))
        for c in checks
    ])).alias("r")).select("r.*")


def issues_report(customers: DataFrame, raw_products: DataFrame,
                  raw_orders: DataFrame, raw_items: DataFrame,
                  as_of: str | Column | None = None) -> DataFrame:
    """One count per data-quality check; every check is present, zero or not.

    Each large table is read and shuffled once: orders are grouped on their
    key (copies give the repeated-row count), flagged against the customer
    ids and counted in one aggregate; lines likewise against order and
    product ids.
    """
    partitions = order_partitions(raw_orders)
    typed = by_order(raw_orders, partitions).select(
        "order_id", parse_customer_id("customer_id").alias("customer_id"),
        "order_date")
    per_order = (with_order_date(typed).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_copies"),
                      F.first("customer_id").alias("customer_id"),
                      F.first("order_date").alias("order_date")))

    def per_item(df: DataFrame) -> DataFrame:
        return df.groupBy("item_id", "order_id").agg(
            F.count(F.lit(1)).alias("_copies"),
            F.first("product_id").alias("product_id"),
            F.first("quantity").alias("quantity"),
            F.first("discount_percent").alias("discount_percent"))
    keyed = per_item(by_order(raw_items.filter(F.col("order_id").isNotNull()), partitions))
    unkeyed = per_item(raw_items.filter(F.col("order_id").isNull()))
    return _count_issues(customers, raw_products, per_order, keyed, unkeyed, as_of)


def published_issues(tables: CleanTables, raw_products: DataFrame, surplus: dict[str, int],
                     as_of: str | Column | None = None) -> DataFrame:
    """``issues_report`` from the published tables.

    They hold each key once, so ``surplus`` gives the repeated rows of the raw
    orders and order lines. Only the catalogue's raw names are read again.
    """
    counts = _count_issues(tables.customers, raw_products,
                           *[t.withColumn("_copies", F.lit(1)) for t in
                             (tables.orders, tables.order_lines, tables.unkeyed_lines)], as_of)
    repeated = F.create_map(*[F.lit(x) for pair in surplus.items() for x in pair])
    return counts.withColumn("issue_count", F.when(
        F.col("check") == "repeated_row", F.element_at(repeated, F.col("table_name")).cast("long"))
        .otherwise(F.col("issue_count")))


def _count_issues(customers: DataFrame, raw_products: DataFrame, orders: DataFrame,
                  keyed: DataFrame, unkeyed: DataFrame, as_of) -> DataFrame:
    """The counts of all checks, from orders and order lines (with and without
    an order_id) that appear once each, with their number of ``_copies``."""
    known_customers = customers.select("customer_id", F.lit(True).alias("_known"))
    order_counts = (orders.join(known_customers, "customer_id", "left")
                    .agg(F.count_if(F.col("customer_id").isNull())
                         .alias("missing_customer_id"),
                         F.count_if(F.col("order_date").isNull())
                         .alias("unparseable_order_date"),
                         F.count_if(F.col("order_date") > moment(as_of)).alias("future_order"),
                         F.count_if(F.col("customer_id").isNotNull()
                                    & F.col("_known").isNull()).alias("unknown_customer"),
                         (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row")))
    order_ids = orders.select("order_id", F.lit(True).alias("_order_known"))
    product_ids = raw_products.select("product_id", F.lit(True).alias("_product_known"))
    items = (keyed.join(order_ids, "order_id", "left")
             .unionByName(unkeyed.withColumn("_order_known", F.lit(None).cast("boolean")))
             .join(product_ids, "product_id", "left"))
    d = F.col("discount_percent")
    item_counts = items.agg(
        F.count_if(F.col("_order_known").isNull()).alias("orphan_order_item"),
        F.count_if(F.col("_product_known").isNull()).alias("unknown_product"),
        F.count_if((d < 0) | (d > 100)).alias("invalid_discount"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row"))
    emails = customers.agg(F.count_if(~is_valid_email("email")).alias("invalid_email"))
    name = F.col("product_name")
    names = raw_products.agg(F.count_if(
        name.isNotNull() & (normalize_product_name(name) != name))
        .alias("untidy_product_name"))
    parts = [
        _stack(order_counts, "shop_orders",
               ["missing_customer_id", "unparseable_order_date", "future_order",
                "unknown_customer", "repeated_row"]),
        _stack(emails, "shop_customers", ["invalid_email"]),
        _stack(names, "shop_products", ["untidy_product_name"]),
        _stack(item_counts, "shop_order_items",
               ["orphan_order_item", "unknown_product", "invalid_discount",
                "zero_quantity", "repeated_row"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a raw table: nulls, blanks, distinct values, the
    least, greatest and most common one, to find faults no check looks for.

    Each column is read and grouped by value on its own, with partial counts
    before the shuffle, so a value on most rows is one row per task.
    """
    parts = []
    for column, kind in table.dtypes:
        value = F.col("value")
        blank = strip_outer_space(value) == "" if kind == "string" else F.lit(False)
        counts = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

        def rows(where: Column) -> Column:
            return F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).alias("n")
        common = F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
        parts.append(counts.agg(
            rows(F.lit(True)).alias("row_count"), rows(value.isNull()).alias("null_count"),
            rows(blank).alias("blank_count"), F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"), common.alias("_common"))
            .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row_count",
                    "null_count", "blank_count", "distinct_count", "min_value", "max_value",
                    F.col("_common.value").cast("string").alias("most_common"),
                    F.coalesce(-F.col("_common.n"), F.lit(0)).alias("most_common_count")))
    return reduce(DataFrame.union, parts)


def line_faults(order_lines: DataFrame, unkeyed_lines: DataFrame, orders: DataFrame,
                as_of: str | Column | None = None) -> DataFrame:
    """Every line with the ``reasons`` that keep it out of revenue figures, in
    alphabetical order; a line without any is fit for them."""
    known = orders.select("order_id", F.lit(True).alias("_known"),
                          (F.col("order_date") > moment(as_of)).alias("_future"))
    lines = order_lines.join(known, "order_id", "left").unionByName(
        unkeyed_lines.withColumn("_known", F.lit(None).cast("boolean"))
        .withColumn("_future", F.lit(False)))
    d = F.col("discount_percent")
    faults = {"future_order": F.col("_future"), "invalid_discount": (d < 0) | (d > 100),
              "orphan_order_item": F.col("_known").isNull(), "zero_quantity": F.col("quantity") == 0}
    return lines.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "discount_percent",
        F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()]))
        .alias("reasons"))


def validity_policy(order_lines: DataFrame, unkeyed_lines: DataFrame,
                    orders: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Line count and net revenue under the keep, exclude and cap policies.

    keep: every line as given. exclude: drop orphan lines, invalid discounts,
    zero quantities and lines of future-dated orders. cap: clamp discounts
    into 0..100 (null stays null). One pass computes all three; the lines
    with an order_id meet their order flags in the order_id partitions they
    already have.
    """
    cutoff = moment(as_of)
    order_flags = orders.select(
        "order_id", F.lit(True).alias("_known"),
        F.coalesce(F.col("order_date") > cutoff, F.lit(False)).alias("_future"))
    flagged = order_lines.join(order_flags, "order_id", "left").unionByName(
        unkeyed_lines.withColumn("_known", F.lit(None).cast("boolean"))
        .withColumn("_future", F.lit(False)))
    d = F.col("discount_percent")
    bad = (F.col("_known").isNull() | (d < 0) | (d > 100)
           | (F.col("quantity") == 0) | F.col("_future"))
    kept = F.coalesce(~bad, F.lit(True))
    capped = F.when(d.isNotNull(), F.least(F.greatest(d, F.lit(0)), F.lit(100))) \
        .cast("decimal(5,2)")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("keep_lines"),
        F.sum(net_amount()).alias("keep_net"),
        F.count_if(kept).alias("exclude_lines"),
        F.sum(F.when(kept, net_amount())).alias("exclude_net"),
        F.count(F.lit(1)).alias("cap_lines"),
        F.sum(net_amount(discount_percent=capped)).alias("cap_net"))
    rows = [F.struct(F.lit(p).alias("policy"),
                     F.col(f"{p}_lines").cast("long").alias("line_count"),
                     money(f"{p}_net").alias("net_revenue"))
            for p in ("keep", "exclude", "cap")]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
