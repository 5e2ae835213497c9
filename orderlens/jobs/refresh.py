"""Nightly jobs that keep published tables up to date.

The analytics refresh cleans the raw exports once, publishes the clean tables
and runs every shop analysis on the published tables. A refresh is a numbered
run. Each of its outputs is written once under the run's number, so a run that
was stopped goes on with the steps it still lacks. A run ends with its
manifest; the next one replaces every output. A stopped run whose exports have
changed since is not continued.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.publishing import SHOP_ANALYSES, written_rows
from orderlens.plans import arrivals, quality
from orderlens.session import checkpoint_dir, scratch_path
from orderlens.sources.files import Versions, publish, write_csv, write_parquet
from orderlens.sources.tables import CleanTables, ShopTables, exported_at, table_path

log = logging.getLogger(__name__)

MANIFEST = "kind STRING, name STRING, status STRING, row_count BIGINT"
_SOURCES = "path STRING, modificationTime TIMESTAMP, length BIGINT, as_of STRING"


def _export_files(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The files of the four exports and the moment of the report, which tell
    whether a stopped run can go on. No file is read."""
    paths = [table_path(tables_dir, f"shop_{name}")
             for name in ("customers", "products", "orders", "order_items")]
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
            .select("path", "modificationTime", "length", F.lit(str(as_of)).alias("as_of")))


def _run_number(spark: SparkSession, out: str, sources: DataFrame) -> int:
    """The last run's number if it was stopped and had the same exports, else
    the next one."""
    started, finished = Versions(spark, f"{out}/started"), Versions(spark, f"{out}/manifest")
    last = started.latest()
    if last is not None and finished.path(last) is None:
        before = started.read_parquet([last], _SOURCES)
        if before.exceptAll(sources).isEmpty() and sources.exceptAll(before).isEmpty():
            return last
    number = (last or 0) + 1
    started.write(number, lambda p: write_parquet(sources, p))
    return number


def analytics_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      as_of=None) -> DataFrame:
    """Refresh every output under ``output_dir`` and return its manifest.

    One row per output: the clean tables (also registered by name), the issue
    counts and the sixteen analyses, each with its status and the rows written.
    Analyses read the published tables alone; one that fails is logged and
    reported, and the others carry on.
    """
    out = (output_dir or scratch_path(spark, "refresh")).rstrip("/")
    as_of = as_of or exported_at(spark, tables_dir)
    run = _run_number(spark, out, _export_files(spark, tables_dir, as_of))

    def saved(kind: str, name: str, write: Callable[[str], None]) -> str:
        return Versions(spark, f"{out}/{kind}/{name}").write(run, write)

    raw = ShopTables(spark, tables_dir)
    manifest, published = [], {}
    for name, table in {"customers": raw.customers.dropDuplicates(["customer_id"]),
                        "products": raw.products, "orders": raw.orders,
                        "order_items": raw.lines}.items():
        path = saved("table", name, lambda p, t=table: write_parquet(t, p))
        published[name] = spark.read.schema(table.schema).parquet(path)
        published[name].createOrReplaceTempView(name)
        manifest.append(("table", name, "ok", published[name].count()))
    tables = CleanTables(**published)

    # Row counts come from the files' footers, so the exports are not read again.
    surplus = {"shop_orders": raw.raw_orders.count() - manifest[2][3],
               "shop_order_items": raw.raw_items.count() - manifest[3][3]}
    issues = quality.published_issues(tables, raw.raw_products, surplus, as_of)
    path = saved("issues", "issues_report", lambda p: write_csv(issues, p))
    manifest.append(("issues", "issues_report", "ok", written_rows(spark, path, issues)))

    for name, job in SHOP_ANALYSES:
        try:
            result = (job(spark, tables, as_of=as_of) if name == "monthly_order_counts"
                      else job(spark, tables))
            path = saved("analysis", name, lambda p, r=result: write_csv(r, p))
            manifest.append(("analysis", name, "ok", written_rows(spark, path, result)))
        except Exception:
            log.exception("analysis %s failed", name)
            manifest.append(("analysis", name, "failed", None))
    rows = spark.createDataFrame(manifest, MANIFEST).coalesce(1)
    Versions(spark, f"{out}/manifest").write(run, lambda p: write_parquet(rows, p))
    return Versions(spark, f"{out}/manifest").read_parquet([run], MANIFEST)


DAILY_REVENUE = "order_day DATE, revenue DECIMAL(38,6), version BIGINT"


def read_daily_revenue(spark: SparkSession, table_root: str) -> DataFrame:
    """The published net revenue of each order day: its latest version."""
    versions = Versions(spark, table_root)
    return (versions.read_parquet(versions.versions(), DAILY_REVENUE).groupBy("order_day")
            .agg(F.max_by("revenue", "version").alias("revenue")))


def nightly_revenue_refresh(spark: SparkSession, tables_dir: str, since=None,
                            table_root: str | None = None) -> DataFrame:
    """Bring the published daily revenue up to date with what arrived after
    ``since`` (by default a day before the export) and return the days that
    changed.

    A table that does not exist yet starts with what was known by ``since``. An
    update appends the new totals of changed days and leaves other days alone.
    As it writes totals and not differences, repeating it counts nothing twice.
    """
    root = table_root or scratch_path(spark, "daily_revenue")
    since = since or exported_at(spark, tables_dir) - timedelta(hours=24)
    raw = ShopTables(spark, tables_dir)
    order_arrivals, item_arrivals = (spark.read.parquet(table_path(tables_dir, f"shop_{name}_arrivals"))
                                     for name in ("order", "order_item"))
    checkpoint_dir(spark)
    days = arrivals.revenue_by_arrival(
        arrivals.known_lines(raw.raw_items, raw.orders, order_arrivals, item_arrivals), since).checkpoint()
    table = Versions(spark, root)

    def append(rows: DataFrame, revenue: str) -> None:
        version = table.next_version()
        table.write(version, lambda p: write_parquet(
            rows.select("order_day", F.col(revenue).alias("revenue"),
                        F.lit(version).cast("long").alias("version")), p))

    if table.latest() is None:
        append(days.filter("old_lines > 0"), "revenue_before")
    changed = days.filter("new_lines > 0").drop("old_lines")
    append(changed, "revenue_after")
    return changed


def quarantine_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    as_of=None) -> DataFrame:
    """Publish order lines fit for revenue figures as ``<output_dir>/accepted``
    and the others, with every reason against them, as ``quarantine``; return
    the latter."""
    out = (output_dir or scratch_path(spark, "quarantine_load")).rstrip("/")
    raw = ShopTables(spark, tables_dir)
    checkpoint_dir(spark)
    judged = quality.line_faults(raw.order_lines, raw.unkeyed_lines, raw.orders,
                                 as_of or exported_at(spark, tables_dir)).checkpoint()
    publish(judged.filter(F.size("reasons") == 0).drop("reasons"), f"{out}/accepted")
    return publish(judged.filter(F.size("reasons") > 0), f"{out}/quarantine")
