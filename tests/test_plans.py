"""Physical plans: no Python UDF, no Cartesian product, no window that holds
every row in one partition, pushed-down scans, one shuffle of the lines."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import analyses as jobs
from orderlens.sources import tables
from orderlens.sources.tables import ShopTables

from .conftest import data_dir

CHECKED = ["revenue_by_category", "top_customers", "monthly_order_counts",
           "never_delivered_customers", "regional_running_revenue",
           "order_gap_risk", "monthly_spend_bands", "yoy_revenue", "category_shift",
           "cohort_retention", "product_pairs", "issues_report", "validity_policy",
           "period_comparison", "period_report_requests", "revenue_rollup",
           "basket_size_distribution", "delivery_lead_times", "order_line_facts",
           "repeat_purchase_rate", "customer_summary"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_windows(plan: str) -> list[str]:
    """Window operators fed by an exchange into one partition."""
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        level, ancestors = depth(line), []
        for above in reversed(lines[:i]):
            if depth(above) < level:
                ancestors.append(above.strip(" :+-"))
                level = depth(above)
            if len(ancestors) == 2:
                break
        windows = [a for a in ancestors if a.startswith("Window")]
        # Offsets of the distributed rank run over one row per partition.
        if windows and not all("_part" in w for w in windows):
            found.append(line)
    return found


@pytest.mark.parametrize("name", CHECKED)
def test_plan_stays_in_the_jvm_and_distributed(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not _single_partition_windows(plan)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.never_delivered_customers(spark, data_dir("sf0.001")))
    schema = next(line for line in plan.splitlines() if "shop_orders" in line)
    assert "order_date" not in schema
    plan = _plan(jobs.net_returned_products(spark, data_dir("sf0.001")))
    schema = next(line for line in plan.splitlines() if "shop_order_items" in line)
    assert "ReadSchema: struct<item_id:bigint,order_id:bigint,product_id:bigint," \
        "quantity:int>" in schema


@pytest.mark.parametrize("name", ["yoy_revenue", "periodic_report"])
def test_comparisons_read_lines_and_orders_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for table in ("shop_order_items.parquet", "shop_orders.parquet"):
        assert sum("FileScan" in line and table in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", ["yoy_revenue", "revenue_concentration", "product_pairs"])
def test_orders_are_read_without_status_and_region(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "region_code" not in plan and "status" not in plan


def test_lines_shuffle_once_before_the_order_join(spark):
    t = ShopTables(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = t.order_lines.join(t.orders, "order_id").groupBy("order_id").count()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2


def test_detector_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).repartition(4).withColumn(
        "r", F.row_number().over(Window.orderBy("id")))
    assert _single_partition_windows(_plan(df))


def test_orders_and_lines_are_dealt_out_by_number_of_orders(spark, monkeypatch):
    monkeypatch.setattr(tables, "ORDERS_PER_TASK", 10)
    t = ShopTables(spark, data_dir("sf0.001"))
    needed = -(-t.raw_orders.count() // 10)
    published = tables.CleanTables(t.customers, t.products, t.raw_orders, t.lines)
    for rows in (t.orders, t.dated_orders, t.order_lines, published.order_lines):
        used = rows.select(F.spark_partition_id()).distinct().count()
        assert used > needed / 2  # a few partitions may get no order


def test_pairs_are_counted_in_partitions_by_number_of_orders(spark, monkeypatch):
    monkeypatch.setattr(tables, "ORDERS_PER_TASK", 10)
    needed = ShopTables(spark, data_dir("sf0.001")).partitions
    pairs = jobs.product_pairs(spark, data_dir("sf0.001"))
    assert pairs.select(F.spark_partition_id()).distinct().count() > needed / 2


def _published(spark):
    """Published tables of 200 orders of 20 customers, with two lines each."""
    orders = spark.range(200).selectExpr("id AS order_id", "id % 20 AS customer_id",
                                         "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(id) AS order_date")
    lines = spark.range(400).selectExpr("id AS item_id", "id DIV 2 AS order_id", "id % 7 AS product_id",
                                        "1 AS quantity")
    return tables.CleanTables(None, None, orders, lines)


def test_published_lines_meet_their_orders_after_they_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(tables, "ORDERS_PER_TASK", 10)
    published = _published(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.product_pairs(spark, published))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert set(re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan)) == {"20"}


def test_gaps_are_found_in_partitions_by_number_of_orders(spark, monkeypatch):
    monkeypatch.setattr(tables, "ORDERS_PER_TASK", 10)
    gaps = jobs.order_gap_risk(spark, _published(spark))
    assert gaps.select(F.spark_partition_id()).distinct().count() > 10


def test_lines_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 30)
    t = ShopTables(spark, data_dir("sf0.001"))
    used = t.lines.select(F.spark_partition_id()).distinct().count()
    assert used > t.raw_items.count() / 60  # a few partitions may get no line


def test_tables_by_order_join_without_a_shuffle(spark, tmp_path):
    t = ShopTables(spark, data_dir("odd"))
    with tables.TablesByOrder(t, str(tmp_path)) as shared:
        joined = shared.order_lines.hint("merge").join(shared.orders, "order_id")
        assert "Exchange" not in _plan(joined)
        for name in ("orders", "lines", "order_lines", "unkeyed_lines"):
            assert Counter(getattr(shared, name).collect()) == Counter(getattr(t, name).collect())
    assert not [x for x in spark.catalog.listTables() if "_by_order_" in x.name]
