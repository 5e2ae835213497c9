"""Streaming jobs: several micro-batches, repeats across batches, restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from orderlens.plans.status import OrderStatusTable, order_status
from orderlens.sources.schemas import RAW_ORDER_ITEMS, RAW_ORDERS, RAW_STATUS_LOG
from orderlens.streaming import jobs as streaming

from .conftest import data_dir
from .shop import item, order


def _drop_files(spark, rows, schema, folder, name):
    """A new file arrives in ``folder``: written apart, then copied in."""
    staging = tempfile.mkdtemp(prefix="staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{staging}/out")
    part = next(f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet"))
    shutil.copy(f"{staging}/out/{part}", f"{folder}/{name}.parquet")
    return folder


def test_orders_ingest_drops_repeats_across_batches_and_restarts(spark):
    src = tempfile.mkdtemp(prefix="orders-src-")
    work = tempfile.mkdtemp(prefix="orders-work-")
    first = [order(1, 5, "2025-01-01 10:00:00"), order(2, "7.0", "06-01-2025"),
             order(2, "7.0", "06-01-2025")]
    _drop_files(spark, first, RAW_ORDERS, src, "part1")
    q = streaming.ingest_orders(spark, src, f"{work}/out", f"{work}/ck", 1)
    streaming.run_until_caught_up(q)
    second = [order(2, "7.0", "06-01-2025"), order(3, "", "junk")]
    _drop_files(spark, second, RAW_ORDERS, src, "part2")
    q = streaming.ingest_orders(spark, src, f"{work}/out", f"{work}/ck", 1)
    streaming.run_until_caught_up(q)
    q = streaming.ingest_orders(spark, src, f"{work}/out", f"{work}/ck", 1)
    streaming.run_until_caught_up(q)
    out = sorted(tuple(r) for r in streaming.read_orders_table(spark, f"{work}/out")
                 .select("order_id", "customer_id").collect())
    assert out == [(1, 5), (2, 7), (3, None)]


def test_items_ingest_keeps_each_item_once(spark):
    src = tempfile.mkdtemp(prefix="items-src-")
    work = tempfile.mkdtemp(prefix="items-work-")
    _drop_files(spark, [item(1, 1, 1, 1), item(2, 99, 1, -1)], RAW_ORDER_ITEMS, src, "a")
    _drop_files(spark, [item(3, 1, 2, 0), item(1, 1, 1, 1)], RAW_ORDER_ITEMS, src, "b")
    streaming.run_until_caught_up(
        streaming.ingest_order_items(spark, src, f"{work}/out", f"{work}/ck", 1))
    got = streaming.read_items_table(spark, f"{work}/out")
    assert sorted(r.item_id for r in got.collect()) == [1, 2, 3]


def test_regional_revenue_joins_lines_arriving_before_their_order(spark):
    orders_src = tempfile.mkdtemp(prefix="o-")
    items_src = tempfile.mkdtemp(prefix="i-")
    work = tempfile.mkdtemp(prefix="w-")
    _drop_files(spark, [item(1, 1, 1, 1, "10.00"), item(2, 2, 1, 2, "5.00")],
                RAW_ORDER_ITEMS, items_src, "a")
    _drop_files(spark, [order(1, 1, "2025-01-01 10:00:00", region="EAST")],
                RAW_ORDERS, orders_src, "a")
    streaming.run_until_caught_up(streaming.regional_daily_revenue_stream(
        spark, orders_src, items_src, f"{work}/p", f"{work}/ck", 1))
    _drop_files(spark, [order(2, 1, "2025-01-01 11:00:00", region="EAST"),
                        order(1, 1, "2025-01-01 10:00:00", region="EAST")],
                RAW_ORDERS, orders_src, "b")
    _drop_files(spark, [item(1, 1, 1, 1, "10.00")], RAW_ORDER_ITEMS, items_src, "b")
    streaming.run_until_caught_up(streaming.regional_daily_revenue_stream(
        spark, orders_src, items_src, f"{work}/p", f"{work}/ck", 1))
    out = streaming.read_regional_daily_revenue(spark, f"{work}/p").collect()
    assert [(r.region_code, str(r.daily_revenue)) for r in out] == [("EAST", "20.000000")]


def test_issue_counts_orphans_resolve_when_the_order_arrives(spark):
    orders_src = tempfile.mkdtemp(prefix="o-")
    items_src = tempfile.mkdtemp(prefix="i-")
    work = tempfile.mkdtemp(prefix="w-")
    _drop_files(spark, [item(1, 1, 1, 0), item(2, 2, 1, 1, discount="110"),
                        item(2, 2, 1, 1, discount="110")], RAW_ORDER_ITEMS, items_src, "a")
    _drop_files(spark, [order(1, None, "junk")], RAW_ORDERS, orders_src, "a")

    def run():
        for q in streaming.issue_count_streams(spark, orders_src, items_src,
                                               f"{work}/p", f"{work}/ck",
                                               "2030-01-01 00:00:00", 1):
            streaming.run_until_caught_up(q)
        return {(r.check, r.table_name): r.issue_count
                for r in streaming.read_issue_counts(spark, f"{work}/p").collect()}
    first = run()
    assert first[("orphan_order_item", "shop_order_items")] == 1
    assert first[("repeated_row", "shop_order_items")] == 1
    _drop_files(spark, [order(2, 3, "2025-01-01 00:00:00")], RAW_ORDERS, orders_src, "b")
    second = run()
    assert second[("orphan_order_item", "shop_order_items")] == 0
    assert second[("missing_customer_id", "shop_orders")] == 1
    assert second[("unparseable_order_date", "shop_orders")] == 1
    assert second[("zero_quantity", "shop_order_items")] == 1
    assert second[("invalid_discount", "shop_order_items")] == 1


def test_status_merge_stream_equals_batch_and_ignores_late_older_events(spark):
    src = tempfile.mkdtemp(prefix="log-")
    work = tempfile.mkdtemp(prefix="st-")
    orders = spark.createDataFrame(
        [order(1, 1, "2025-01-01 00:00:00", "PLACED"),
         order(2, 1, "2025-01-01 00:00:00", "SHIPPED")], RAW_ORDERS)
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    batches = [
        [(1, "PLACED", t0), (1, " delivered ", t0 + dt.timedelta(days=2)), (9, "PLACED", t0)],
        [(1, "shipped", t0 + dt.timedelta(days=1)), (1, "PLACED", t0)],
    ]
    for i, rows in enumerate(batches):
        _drop_files(spark, rows, RAW_STATUS_LOG, src, f"b{i}")
    streaming.run_until_caught_up(streaming.merge_status_stream(
        spark, src, orders, f"{work}/t", f"{work}/ck", 1))
    got = {r.order_id: (r.current_status, r.event_count)
           for r in OrderStatusTable(spark, f"{work}/t").read().collect()}
    assert got == {1: ("DELIVERED", 3), 2: ("SHIPPED", 0)}
    log = spark.createDataFrame([r for b in batches for r in b], RAW_STATUS_LOG)
    batch = {r.order_id: (r.current_status, r.event_count)
             for r in order_status(orders, log).collect()}
    assert batch == got


def test_hourly_watermark_drops_rows_that_arrive_too_late(spark):
    src = tempfile.mkdtemp(prefix="h-")
    work = tempfile.mkdtemp(prefix="hw-")
    _drop_files(spark, [order(1, 1, "2025-01-01 10:10:00"),
                        order(2, 1, "2025-01-01 10:20:00")], RAW_ORDERS, src, "a")
    _drop_files(spark, [order(3, 1, "2025-01-01 15:00:00")], RAW_ORDERS, src, "b")
    _drop_files(spark, [order(5, 1, "2025-01-01 16:00:00")], RAW_ORDERS, src, "c")
    # With two stateful steps, lateness is judged against the watermark that
    # held when the previous batch started (14:00 here), so 10:30 is too late.
    _drop_files(spark, [order(4, 1, "2025-01-01 10:30:00"),
                        order(6, 1, "2025-01-01 20:00:00")], RAW_ORDERS, src, "d")
    streaming.run_until_caught_up(streaming.hourly_orders_stream(
        spark, src, f"{work}/out", f"{work}/ck", "1 hour", 1))
    out = spark.read.parquet(f"{work}/out").select(
        F.col("hour_start").cast("string").alias("h"), "orders").collect()
    counts = {r.h: r.orders for r in out}
    assert counts["2025-01-01 10:00:00"] == 2
    assert counts["2025-01-01 15:00:00"] == 1
    assert counts["2025-01-01 16:00:00"] == 1


def test_hourly_counts_ignore_orders_dated_after_the_export(spark):
    src = tempfile.mkdtemp(prefix="h-")
    work = tempfile.mkdtemp(prefix="hw-")
    _drop_files(spark, [order(1, 1, "2025-01-01 10:10:00"),
                        order(2, 1, "2026-06-01 10:00:00")], RAW_ORDERS, src, "a")
    for day in range(2, 6):
        _drop_files(spark, [order(day + 1, 1, f"2025-01-0{day} 10:00:00")], RAW_ORDERS, src, f"b{day}")
    streaming.run_until_caught_up(streaming.hourly_orders_stream(
        spark, src, f"{work}/out", f"{work}/ck", "1 hour", 1, as_of="2025-02-01 00:00:00"))
    hours = spark.read.parquet(f"{work}/out").select(F.col("hour_start").cast("string")).collect()
    assert {h[0][:10] for h in hours} >= {f"2025-01-0{d}" for d in range(1, 5)}


def test_stream_join_keeps_only_the_net_amount_of_a_line(spark):
    folder = data_dir("sf0.001")
    joined = streaming._joined_lines(spark, f"{folder}/shop_orders.parquet",
                                     f"{folder}/shop_order_items.parquet", None)
    assert joined.columns == ["order_id", "net", "order_date", "region_code"]


def test_stream_state_is_saved_as_changes(spark):
    streaming.use_rocksdb_state(spark)
    assert spark.conf.get(f"{streaming.ROCKSDB}.changelogCheckpointing.enabled") == "true"
    assert spark.conf.get(f"{streaming.ROCKSDB}.trackTotalNumberOfRows") == "false"
