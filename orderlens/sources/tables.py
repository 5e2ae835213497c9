"""Reading the raw shop tables and deriving the clean ones.

``ShopTables`` is the single place that knows how raw exports become the
inputs every analysis shares:

* ``orders``  one row per order_id, customer id typed, order date parsed
* ``lines``   one row per item_id, all values as given
* ``order_lines``  lines that carry an order_id, hash-partitioned on
  order_id so that the join to ``orders`` reuses the shuffle that removed
  repeated lines
* ``products`` names normalized
* ``customers`` as given

Repeated rows in the raw tables are exact copies, so removing them by key is
the same as removing them by all columns.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import (normalize_product_name, parse_customer_id,
                                 with_order_date)
from orderlens.sources.files import read_csv, write_parquet
from orderlens.sources.schemas import CLEAN_ORDER_ITEMS, RAW_TABLES


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, tables_dir: str, name: str,
             fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``: headed comma-separated exports, where
    an empty field is null and values keep their white space (the cleaning
    steps decide what to strip).
    """
    path = table_path(tables_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, RAW_TABLES[name])
    return spark.read.schema(RAW_TABLES[name]).parquet(path)


#: A task cleans and joins about so many orders with their lines, however many
#: there are: its memory does not grow with the tables.
ORDERS_PER_TASK = 100_000

#: The same for lines that are cleaned without their orders.
LINES_PER_TASK = 300_000


def _partitions_of(rows: DataFrame, per_task: int) -> int | None:
    """Partitions of ``per_task`` rows; None leaves it to Spark, for tables that
    give each core less.

    The rows of Parquet files are counted from their footers.
    """
    needed = -(-rows.count() // per_task)
    return needed if needed > rows.sparkSession.sparkContext.defaultParallelism else None


def order_partitions(orders: DataFrame) -> int | None:
    """Partitions to deal orders and their lines into."""
    return _partitions_of(orders, ORDERS_PER_TASK)


def by_order(rows: DataFrame, partitions: int | None) -> DataFrame:
    """``rows`` hash-partitioned on order_id."""
    return rows.repartition(partitions, "order_id") if partitions else rows.repartition("order_id")


def clean_orders(raw_orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per order: typed customer id, parsed date, nothing dropped.

    Rows are hash-partitioned on order_id first, ids and dates are parsed
    inside those partitions, and the repeated rows are removed there without
    a second shuffle. Copies agree on every column, so the text columns can
    join order_id as grouping keys and only fixed-width values are carried
    as aggregates: Spark then removes repeats by hashing, never by sorting.
    """
    typed = by_order(raw_orders, partitions).select(
        "order_id", parse_customer_id("customer_id").alias("customer_id"),
        "order_date", "status", "region_code")
    once = (with_order_date(typed)
            .groupBy("order_id", "status", "region_code")
            .agg(F.first("customer_id").alias("customer_id"),
                 F.first("order_date").alias("order_date")))
    return once.select("order_id", "customer_id", "order_date", "status", "region_code")


def dated_orders(raw_orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """``clean_orders`` without status and region, for analyses by customer or date.

    All values are fixed-width aggregates, so those an analysis does not use are
    neither read nor shuffled.
    """
    typed = by_order(raw_orders.select("order_id", "customer_id", "order_date"), partitions) \
        .withColumn("customer_id", parse_customer_id("customer_id"))
    return with_order_date(typed).groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"), F.first("order_date").alias("order_date"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Products with stripped, title-cased names; everything else as given."""
    return raw_products.withColumn(
        "product_name", normalize_product_name("product_name"))


def clean_order_items(raw_items: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per item_id, all six columns as given.

    Grouping on (item_id, order_id) is the same as grouping on item_id, since
    copies agree on every column, and it lets a filter on order_id reach the
    scan. With ``partitions``, lines are dealt out on item_id first and repeats
    are removed there, so no task holds more lines when there are more in all.
    """
    rows = raw_items.repartition(partitions, "item_id") if partitions else raw_items
    return rows.dropDuplicates(["item_id", "order_id"])


def order_lines(raw_items: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lines that name an order, once each, hash-partitioned on order_id.

    Lines without an order_id can never join an order, so they are dropped
    before the shuffle (they would otherwise all land in one partition). The
    de-duplication then runs inside the order_id partitions, and a join to
    ``clean_orders`` on order_id needs no second shuffle of the lines.
    """
    return (by_order(raw_items.filter(F.col("order_id").isNotNull()), partitions)
            .dropDuplicates(["order_id", "item_id"]))


def unkeyed_lines(raw_items: DataFrame) -> DataFrame:
    """Lines without an order_id, once each: orphans by definition."""
    return raw_items.filter(F.col("order_id").isNull()).dropDuplicates(["item_id"])


class CleanTables:
    """The four clean tables as published, for analyses that do not touch the
    raw exports. It offers what the analyses take from ``ShopTables``."""

    def __init__(self, customers: DataFrame, products: DataFrame, orders: DataFrame,
                 order_items: DataFrame):
        self.customers = customers
        self.products = products
        self.orders = orders
        self.lines = order_items

    @cached_property
    def partitions(self) -> int | None:
        return order_partitions(self.orders)

    @property
    def dated_orders(self) -> DataFrame:
        return self.orders.select("order_id", "customer_id", "order_date")

    @property
    def order_lines(self) -> DataFrame:
        return by_order(self.lines.filter(F.col("order_id").isNotNull()), self.partitions)

    @property
    def unkeyed_lines(self) -> DataFrame:
        return self.lines.filter(F.col("order_id").isNull())


class TablesByOrder(CleanTables):
    """Clean tables for many analyses in a row.

    Orders and lines are written once to ``root``, in buckets of order_id, when an
    analysis first needs them. Analyses then join them without cleaning or
    shuffling them again. Leaving the ``with`` block takes the two tables out of
    the session's catalog.
    """

    def __init__(self, tables: ShopTables, root: str):
        self._source = tables
        self._root = root
        self._names: list[str] = []

    def __enter__(self) -> TablesByOrder:
        return self

    def __exit__(self, *_) -> None:
        for name in self._names:
            self._source.customers.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")

    def _in_buckets(self, rows: DataFrame, kind: str) -> DataFrame:
        spark = rows.sparkSession
        buckets = self._source.partitions or spark.sparkContext.defaultParallelism
        name = f"{kind}_by_order_{uuid.uuid4().hex}"
        (rows.write.bucketBy(buckets, "order_id").option("path", f"{self._root}/{name}")
         .saveAsTable(name))
        self._names.append(name)
        return spark.table(name)

    @property
    def customers(self) -> DataFrame:
        return self._source.customers

    @property
    def products(self) -> DataFrame:
        return self._source.products

    @cached_property
    def orders(self) -> DataFrame:
        return self._in_buckets(self._source.orders, "orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._in_buckets(self._source.order_lines, "lines")

    @cached_property
    def unkeyed_lines(self) -> DataFrame:
        path = f"{self._root}/unkeyed_{uuid.uuid4().hex}"
        write_parquet(self._source.unkeyed_lines, path)
        return self._source.customers.sparkSession.read.schema(CLEAN_ORDER_ITEMS).parquet(path)

    @property
    def lines(self) -> DataFrame:
        return self.order_lines.unionByName(self.unkeyed_lines)


def exported_at(spark: SparkSession, tables_dir: str) -> datetime:
    """The moment of the export: the "now" of orders, products and customers."""
    export = spark.read.parquet(table_path(tables_dir, "shop_export"))
    return export.agg(F.max("exported_at")).first()[0]


class ShopTables:
    """Lazily built raw and clean DataFrames over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name, self.fmt)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.raw("shop_customers")

    @cached_property
    def raw_products(self) -> DataFrame:
        return self.raw("shop_products")

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.raw("shop_orders")

    @cached_property
    def raw_items(self) -> DataFrame:
        return self.raw("shop_order_items")

    @cached_property
    def status_log(self) -> DataFrame:
        return self.raw("order_status_log")

    @cached_property
    def report_requests(self) -> DataFrame:
        return self.raw("report_requests")

    @cached_property
    def partitions(self) -> int | None:
        return order_partitions(self.raw_orders)

    @property
    def customers(self) -> DataFrame:
        return self.raw_customers

    @property
    def products(self) -> DataFrame:
        return clean_products(self.raw_products)

    @property
    def orders(self) -> DataFrame:
        return clean_orders(self.raw_orders, self.partitions)

    @property
    def dated_orders(self) -> DataFrame:
        return dated_orders(self.raw_orders, self.partitions)

    @property
    def lines(self) -> DataFrame:
        return clean_order_items(self.raw_items, _partitions_of(self.raw_items, LINES_PER_TASK))

    @property
    def order_lines(self) -> DataFrame:
        return order_lines(self.raw_items, self.partitions)

    @property
    def unkeyed_lines(self) -> DataFrame:
        return unkeyed_lines(self.raw_items)
