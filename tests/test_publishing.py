"""Outputs: CSV round trips, clean publishing, analysis exports, text reports
and the merged order-status table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import analyses as jobs
from orderlens.jobs import publishing
from orderlens.plans import status
from orderlens.plans.status import OrderStatusTable, order_status
from orderlens.sources.files import Versions
from orderlens.sources.schemas import RAW_ORDERS, RAW_STATUS_LOG

from .conftest import data_dir
from .shop import item, order, product, write_tables


def test_csv_round_trip_keeps_every_row_and_null(spark):
    folder = write_tables(spark, items=[
        item(1, 1, 1, 1), item(1, 1, 1, 1), item(2, None, 3, -2, None, None),
        item(3, 4, 5, 0, "0.99", "12.50")])
    out = tempfile.mkdtemp(prefix="csv-")
    back = publishing.order_items_csv_round_trip(spark, folder, out)
    original = spark.read.parquet(f"{folder}/shop_order_items.parquet")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))
    again = publishing.order_items_csv_round_trip(spark, folder, out)
    assert again.count() == 4
    assert publishing.latest_output(spark, out).endswith("v=2/attempt=0")


def test_clean_load_publishes_and_reruns_without_duplicates(spark):
    out = tempfile.mkdtemp(prefix="load-")
    folder = data_dir("odd")
    first = {r.table_name: r.row_count for r in
             publishing.clean_load(spark, folder, out).collect()}
    second = {r.table_name: r.row_count for r in
              publishing.clean_load(spark, folder, out).collect()}
    assert first == second
    raw = spark.read.parquet(f"{folder}/shop_orders.parquet")
    assert first["orders"] == raw.select("order_id").distinct().count()
    assert spark.table("orders").count() == first["orders"]
    assert spark.table("issues").count() == 12


def test_export_writes_every_analysis_and_records_failures(spark):
    out = tempfile.mkdtemp(prefix="export-")
    folder = data_dir("sf0.001")
    manifest = {r.analysis: (r.status, r.row_count) for r in
                publishing.export_analyses(spark, folder, out).collect()}
    assert len(manifest) == 16 and all(s == "ok" for s, _ in manifest.values())
    assert manifest["top_customers"][1] == jobs.top_customers(spark, folder).count()
    written = spark.read.option("header", True).csv(
        publishing.latest_output(spark, f"{out}/revenue_by_category"))
    assert written.count() == manifest["revenue_by_category"][1]
    broken = {r.analysis: r.status for r in
              publishing.export_analyses(spark, "/nonexistent-tables", out).collect()}
    assert set(broken.values()) == {"failed"}


def test_issue_lines(spark):
    out = tempfile.mkdtemp(prefix="issues-")
    lines = [r.line for r in
             publishing.issues_report_text(spark, data_dir("odd"), out).collect()]
    assert len(lines) == 12
    assert any(x.startswith("Invalid emails found: ") for x in lines)
    assert any(x.startswith("shop_order_items zero_quantity: ") for x in lines)


def test_status_merge_in_two_parts_equals_one_and_reruns_change_nothing(spark):
    t0 = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([order(1, 1, "2025-01-01 00:00:00", "PLACED"),
                                    order(2, 1, "2025-01-01 00:00:00", "CANCELLED"),
                                    order(3, 1, "2025-01-01 00:00:00", "PLACED")],
                                   RAW_ORDERS)
    early = [(1, "PLACED", t0), (1, "SHIPPED", t0 + dt.timedelta(days=1)),
             (2, "placed ", t0)]
    late = [(1, "Delivered", t0 + dt.timedelta(days=3)), (1, "SHIPPED", t0 +
            dt.timedelta(days=1)), (2, "CANCELLED", t0 + dt.timedelta(hours=1)),
            (77, "PLACED", t0)]
    root = tempfile.mkdtemp(prefix="status-")
    table = OrderStatusTable(spark, root)
    table.merge(orders, spark.createDataFrame(early, RAW_STATUS_LOG))
    table.merge(orders, spark.createDataFrame(late, RAW_STATUS_LOG))
    table.merge(orders, spark.createDataFrame(late, RAW_STATUS_LOG))
    got = {r.order_id: (r.current_status, r.event_count)
           for r in table.read().collect()}
    whole = {r.order_id: (r.current_status, r.event_count) for r in
             order_status(orders, spark.createDataFrame(early + late,
                                                        RAW_STATUS_LOG)).collect()}
    assert got == whole == {1: ("DELIVERED", 3), 2: ("CANCELLED", 2), 3: ("PLACED", 0)}


def test_status_merge_cut_short_takes_in_later_events_when_run_again(spark, monkeypatch):
    t0 = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([order(1, 1, "2025-01-01 00:00:00", "PLACED"),
                                    order(2, 1, "2025-01-01 00:00:00", "PLACED")], RAW_ORDERS)
    log = [(1, "PLACED", t0), (1, "SHIPPED", t0 + dt.timedelta(days=1)),
           (1, "DELIVERED", t0 + dt.timedelta(days=2)), (2, "CANCELLED", t0)]
    root = tempfile.mkdtemp(prefix="status-")
    write = Versions.write

    def cut_short(self, version, writer):
        def stop(path):
            writer(path)
            os.remove(f"{path}/_SUCCESS")
            raise OSError("stopped before the end of the write")
        return write(self, version, stop)

    table = OrderStatusTable(spark, root)
    table.merge(orders, spark.createDataFrame(log[:1], RAW_STATUS_LOG))
    for known in (2, 3):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Versions, "write", cut_short)
            table.merge(orders, spark.createDataFrame(log[:known], RAW_STATUS_LOG))
    for _ in range(2):
        table.merge(orders, spark.createDataFrame(log, RAW_STATUS_LOG))
        got = {r.order_id: (r.current_status, r.event_count)
               for r in table.read().collect()}
        assert got == {1: ("DELIVERED", 3), 2: ("CANCELLED", 1)}


def test_status_table_writes_changes_only_and_compacts(spark, monkeypatch):
    monkeypatch.setattr(status, "COMPACT_AFTER", 4)
    t0 = dt.datetime(2025, 1, 1)
    table = OrderStatusTable(spark, tempfile.mkdtemp(prefix="status-"))
    exported, log = {}, []
    for day in range(6):
        exported |= {day: "PLACED", 0: f"EXPORT {day % 2}"}
        log += [(o, s, t0 + dt.timedelta(days=day))
                for o, s in ((1, "SHIPPED"), (day + 2, "placed"))]
        orders = spark.createDataFrame(
            [order(o, 1, "2025-01-01 00:00:00", s) for o, s in exported.items()], RAW_ORDERS)
        table.merge(orders, spark.createDataFrame(log, RAW_STATUS_LOG))
        written = table.changes.read_parquet([table.changes.latest()], status.STATUS_CHANGES_DDL)
        assert written.count() <= 4
        whole = order_status(orders, spark.createDataFrame(log, RAW_STATUS_LOG))
        assert (Counter(map(tuple, table.read().collect()))
                == Counter(map(tuple, whole.collect())))
    assert table.compacted.versions() == [4]


def test_validity_policies(spark):
    folder = write_tables(
        spark, products=[product(1)],
        orders=[order(1, 1, "2025-01-01 00:00:00"), order(2, 1, "2099-01-01 00:00:00")],
        items=[item(1, 1, 1, 1, "100.00", "110"), item(2, 1, 1, 1, "100.00", "-5"),
               item(3, 1, 1, 0, "100.00"), item(4, 99, 1, 1, "100.00"),
               item(5, 2, 1, 1, "100.00"), item(6, 1, 1, 1, "100.00", None),
               item(7, 1, 1, 1, "100.00", "100")])
    out = {r.policy: (r.line_count, str(r.net_revenue)) for r in
           jobs.validity_policy(spark, folder, "2030-01-01 00:00:00").collect()}
    assert out == {"keep": (7, "295.00"), "exclude": (2, "0.00"),
                   "cap": (7, "300.00")}


def test_csv_exports_read_with_declared_schemas(spark):
    from orderlens.jobs.analyses import revenue_by_category as by_parquet
    from orderlens.plans.revenue import revenue_by_category
    from orderlens.sources.files import write_csv
    from orderlens.sources.tables import ShopTables
    folder = data_dir("odd")
    csv_dir = tempfile.mkdtemp(prefix="csv-tables-")
    parquet = ShopTables(spark, folder)
    for name in ["shop_products", "shop_order_items"]:
        write_csv(parquet.raw(name), f"{csv_dir}/{name}.csv")
    t = ShopTables(spark, csv_dir, fmt="csv")
    got = Counter(map(tuple, revenue_by_category(t.lines, t.products).collect()))
    assert got == Counter(map(tuple, by_parquet(spark, folder).collect()))


def test_versions_skip_incomplete_attempts_and_never_rewrite(spark):
    from orderlens.sources.files import Versions, write_parquet
    root = tempfile.mkdtemp(prefix="versions-")
    v = Versions(spark, root)
    df = spark.range(3)
    first = v.write(1, lambda p: write_parquet(df, p))
    assert v.write(1, lambda p: write_parquet(spark.range(9), p)) == first
    os.makedirs(f"{root}/v=2/attempt=0")  # a write that was cut short
    assert v.versions() == [1] and v.next_version() == 2
    second = v.write(2, lambda p: write_parquet(spark.range(5), p))
    assert second.endswith("v=2/attempt=1") and v.latest() == 2
    assert os.path.isdir(f"{root}/v=2/attempt=0")
    assert v.read_parquet([1], "id BIGINT").count() == 3


def test_csv_ingest_changes_no_value(spark):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        rows = publishing.csv_ingest(spark, folder)
        for name in ("customers", "products", "orders", "order_items"):
            table = spark.read.parquet(f"{folder}/shop_{name}.parquet")
            given = table.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string"
                                   else F.col(c) for c, kind in table.dtypes])
            read = rows.filter(F.col("table_name") == name).select(*[
                "order_customer_id" if name == "orders" and c == "customer_id" else c
                for c in table.columns])
            assert given.exceptAll(read).isEmpty() and read.count() == given.count()
