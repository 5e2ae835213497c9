"""Product and category analyses over order lines (orphan lines included)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import (discount_amount, exact_money, gross_amount,
                                 money, net_amount, ratio)
from orderlens.operators import dense_rank_within


def units_per_product(lines: DataFrame) -> DataFrame:
    """Units bought (positive quantities) and returned (negated) per product."""
    q = F.col("quantity")
    return lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("purchased"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("returned"))


def net_returned_products(lines: DataFrame) -> DataFrame:
    """Products with strictly more units returned than bought."""
    return units_per_product(lines).filter(F.col("returned") > F.col("purchased"))


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Units bought and returned per product, and the returned share."""
    units = units_per_product(lines)
    return units.withColumn(
        "return_rate",
        ratio("returned", F.col("purchased") + F.col("returned"), 4))


def return_rate_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned units over all units moved, per category."""
    units = (units_per_product(lines)
             .join(products.select("product_id", "category"), "product_id")
             .groupBy("category")
             .agg(F.sum("purchased").alias("purchased"),
                  F.sum("returned").alias("returned")))
    return units.select(
        "category",
        ratio("returned", F.col("purchased") + F.col("returned"), 4)
        .alias("return_rate"))


def product_rank_in_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Dense rank of clean product names by net revenue within a category.

    Products sharing a clean name merge. The rank is computed without a
    window per category (a handful of categories would hold everything in a
    handful of tasks): see ``dense_rank_within``.
    """
    per_product = lines.groupBy("product_id").agg(F.sum(net_amount()).alias("net"))
    per_name = (per_product
                .join(products.select("product_id", "category", "product_name"),
                      "product_id")
                .groupBy("category", "product_name")
                .agg(exact_money(F.sum("net")).alias("total_revenue")))
    return dense_rank_within(per_name, "category", "total_revenue",
                             rank="rank_in_category")


def discount_cost_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Gross, valid discount, invalid-discount line count and net per category."""
    d = F.col("discount_percent")
    valid = d.between(0, 100)
    per_product = lines.groupBy("product_id").agg(
        F.sum(gross_amount()).alias("gross"),
        F.sum(F.when(valid, discount_amount())).alias("discount"),
        F.count_if(~valid).alias("invalid"),
        F.sum(net_amount()).alias("net"))
    by_category = (per_product
                   .join(products.select("product_id", "category"), "product_id")
                   .groupBy("category")
                   .agg(F.sum("gross").alias("gross"),
                        F.sum("discount").alias("discount"),
                        F.sum("invalid").alias("invalid"),
                        F.sum("net").alias("net")))
    return by_category.select(
        "category", money("gross").alias("gross"), money("discount").alias("discount"),
        F.col("invalid").cast("long").alias("invalid_discount_lines"),
        money("net").alias("net_revenue"))


def product_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """What each product earned after its cost price.

    Returned units give their cost back. Lines without a price or a discount
    have no revenue and do not count. Lines are summed per product before they
    meet the catalogue.
    """
    sold = (lines.filter(F.col("unit_price").isNotNull() & F.col("discount_percent").isNotNull())
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), exact_money(F.sum(net_amount())).alias("net_revenue")))
    cost = (F.col("units").cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(38,2)")
    profit = exact_money(F.col("net_revenue") - F.col("cost"))
    return (sold.join(products.select("product_id", "product_name", "category", "cost_price"), "product_id")
            .withColumn("cost", cost).withColumn("profit", profit)
            .select("product_id", "product_name", "category", "units", "net_revenue", "cost", "profit",
                    ratio(F.col("profit") * F.lit(100).cast("decimal(3,0)"), "net_revenue", 2)
                    .alias("margin_percent")))
