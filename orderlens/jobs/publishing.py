"""Runners that write outputs: clean tables, analysis exports, text reports,
CSV round trips and the merged order-status table.

Each takes an optional output folder; without one, a new folder under the
shared checkpoint folder (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs import analyses
from orderlens.plans import quality
from orderlens.plans.status import OrderStatusTable
from orderlens.session import scratch_path
from orderlens.sources.files import (Versions, publish, read_csv, read_lines,
                                     write_csv, write_lines)
from orderlens.sources.schemas import RAW_ORDER_ITEMS, RAW_TABLES
from orderlens.sources.tables import ShopTables, TablesByOrder, exported_at

log = logging.getLogger(__name__)

# The sixteen shop analyses, in the order they are reported.
SHOP_ANALYSES: list[tuple[str, Callable[..., DataFrame]]] = [
    ("revenue_by_category", analyses.revenue_by_category),
    ("top_customers", analyses.top_customers),
    ("monthly_order_counts", analyses.monthly_order_counts),
    ("never_delivered_customers", analyses.never_delivered_customers),
    ("net_returned_products", analyses.net_returned_products),
    ("return_rate_by_category", analyses.return_rate_by_category),
    ("regional_running_revenue", analyses.regional_running_revenue),
    ("product_rank_in_category", analyses.product_rank_in_category),
    ("order_gap_risk", analyses.order_gap_risk),
    ("monthly_spend_bands", analyses.monthly_spend_bands),
    ("customer_value_quartiles", analyses.customer_value_quartiles),
    ("yoy_revenue", analyses.yoy_revenue),
    ("category_shift", analyses.category_shift),
    ("revenue_concentration", analyses.revenue_concentration),
    ("cohort_retention", analyses.cohort_retention),
    ("product_pairs", analyses.product_pairs),
]

# Labels of the issue-count text report; other checks are labelled
# "<table_name> <check>".
ISSUE_LABELS = {
    "missing_customer_id": "Orders with missing customer_id",
    "invalid_email": "Invalid emails found",
    "orphan_order_item": "order_items with invalid order_id",
}


def clean_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
               as_of=None) -> DataFrame:
    """Clean the four raw tables, publish them and the issue counts.

    Each table is written as the next version of ``<output_dir>/<name>``
    and registered as ``customers``, ``products``, ``orders``,
    ``order_items`` and ``issues``. Returns the row count of each published
    table.
    """
    out = (output_dir or scratch_path(spark, "clean_load")).rstrip("/")
    t = ShopTables(spark, tables_dir)
    tables = [("customers", t.customers.dropDuplicates(["customer_id"])),
              ("products", t.products), ("orders", t.orders),
              ("order_items", t.lines)]
    counts = []
    for name, df in tables:
        published = publish(df, f"{out}/{name}", name)
        counts.append((name, published.count()))
    issues = quality.issues_report(t.customers, t.raw_products, t.raw_orders, t.raw_items,
                                   as_of or exported_at(spark, tables_dir))
    publish(issues, f"{out}/issues", "issues")
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def written_rows(spark: SparkSession, path: str, df: DataFrame) -> int:
    """Rows in the CSV files that ``df`` was written to. Files without text
    have no line breaks inside values and are read in splits."""
    text = any(kind == "string" for _, kind in df.dtypes)
    return read_csv(spark, path, df.schema, multiline=text).count()


def export_analyses(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    as_of=None) -> DataFrame:
    """Write each shop analysis as headed CSV, the next version of
    ``<output_dir>/<analysis>``.

    The row count in the manifest is read back from the written files, so
    it counts what was actually saved; a failing analysis is recorded and
    the others carry on. Orders and lines are cleaned and shuffled once for all
    analyses.
    """
    out = (output_dir or scratch_path(spark, "analyses")).rstrip("/")
    manifest = []
    with TablesByOrder(ShopTables(spark, tables_dir), scratch_path(spark, "by-order")) as tables:
        for name, job in SHOP_ANALYSES:
            try:
                df = job(spark, tables, as_of=as_of or exported_at(spark, tables_dir)) \
                    if name == "monthly_order_counts" else job(spark, tables)
                versions = Versions(spark, f"{out}/{name}")
                path = versions.write(versions.next_version(), lambda p, df=df: write_csv(df, p))
                manifest.append((name, "ok", written_rows(spark, path, df)))
            except Exception:
                log.exception("analysis %s failed", name)
                manifest.append((name, "failed", None))
    return spark.createDataFrame(manifest, "analysis STRING, status STRING, row_count BIGINT")


def latest_output(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``."""
    versions = Versions(spark, root)
    latest = versions.latest()
    return versions.path(latest) if latest is not None else None


def issues_report_text(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the issue counts as 'label: count' lines and read them back."""
    out = output_dir or scratch_path(spark, "issues_report_text")
    t = ShopTables(spark, tables_dir)
    issues = quality.issues_report(t.customers, t.raw_products, t.raw_orders,
                                   t.raw_items, as_of or exported_at(spark, tables_dir))
    label = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in ISSUE_LABELS.items()
                                    for x in (F.lit(k), F.lit(v))]), F.col("check")),
        F.concat_ws(" ", "table_name", "check"))
    lines = issues.select(F.concat(label, F.lit(": "),
                                   F.col("issue_count").cast("string")).alias("line"))
    versions = Versions(spark, out)
    path = versions.write(versions.next_version(), lambda p: write_lines(lines, "line", p))
    return read_lines(spark, path)


def order_items_csv_round_trip(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Export every order line as headed CSV and read it back typed."""
    out = output_dir or scratch_path(spark, "order_items_csv")
    raw = ShopTables(spark, tables_dir).raw_items
    versions = Versions(spark, out)
    path = versions.write(versions.next_version(), lambda p: write_csv(raw, p))
    return read_csv(spark, path, RAW_ORDER_ITEMS)


def csv_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four raw exports as headed CSV and read them back typed.

    One row per row of the four tables, named by table_name; an empty field is
    null and every other value is unchanged. The text customer_id of orders is
    order_customer_id. Order lines hold no text, so their files are read in
    splits.
    """
    out = output_dir or scratch_path(spark, "csv_exports")
    tables = ShopTables(spark, tables_dir)
    parts = []
    for name in ("customers", "products", "orders", "order_items"):
        table = f"shop_{name}"
        versions = Versions(spark, f"{out}/{table}")
        path = versions.write(versions.next_version(), lambda p, t=table: write_csv(tables.raw(t), p))
        read = read_csv(spark, path, RAW_TABLES[table], multiline=name != "order_items")
        typed = [F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.col(c)
                 for c, kind in read.dtypes]
        read = read.select(F.lit(name).alias("table_name"), *typed)
        parts.append(read.withColumnRenamed("customer_id", "order_customer_id")
                     if name == "orders" else read)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select(
        "table_name", "customer_id", "customer_name", "email", "registration_date", "customer_type",
        "product_id", "product_name", "category", "subcategory", "cost_price", "order_id",
        "order_customer_id", "order_date", "status", "region_code", "item_id", "quantity",
        "unit_price", "discount_percent")


def order_status_upsert(spark: SparkSession, tables_dir: str,
                        table_root: str | None = None) -> DataFrame:
    """Merge the status log into the current-status table and return it."""
    root = table_root or scratch_path(spark, "order_status")
    t = ShopTables(spark, tables_dir)
    table = OrderStatusTable(spark, root)
    table.merge(t.raw_orders, t.status_log)
    return table.read()
