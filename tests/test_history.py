"""Late arrivals, the order backlog, expected orders and the nightly refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import analyses as jobs
from orderlens.jobs import publishing, refresh
from orderlens.plans import arrivals, lifetime
from orderlens.plans.status import overdue_orders
from orderlens.sources.files import Versions
from orderlens.sources.schemas import RAW_ORDER_ITEMS, RAW_ORDERS, RAW_STATUS_LOG
from orderlens.sources.tables import ShopTables, clean_orders, exported_at
from orderlens.streaming import jobs as streaming

from .conftest import data_dir
from .shop import item, order, write_tables

CLOSE = dt.datetime(2025, 2, 1)


def _arrived(spark, key, rows):
    return spark.createDataFrame(rows, f"{key} bigint, arrived_at timestamp_ntz")


def test_months_are_restated_by_late_orders_and_late_lines(spark):
    early, late = CLOSE - dt.timedelta(days=9), CLOSE + dt.timedelta(seconds=1)
    orders = clean_orders(spark.createDataFrame(
        [order(1, 1, "2025-01-05 10:00:00"), order(2, None, "2025-01-31 23:59:59"),
         order(3, 1, "2025-02-01 00:00:00"), order(4, 1, "N/A")], RAW_ORDERS))
    items = spark.createDataFrame(
        [item(1, 1, 1, 1, "10.00"), item(1, 1, 1, 1, "10.00"), item(2, 1, 1, 2, "10.00"),
         item(3, 2, 1, 1, "7.00"), item(4, 3, 1, 1, "5.00"), item(5, 1, 1, 1, None),
         item(6, 4, 1, 1), item(7, 99, 1, 1), item(8, None, 1, 1), item(9, 1, 1, -1, "1.00")],
        RAW_ORDER_ITEMS)
    order_arrivals = _arrived(spark, "order_id", [(1, early), (1, late), (2, late), (3, late), (4, early)])
    item_arrivals = _arrived(spark, "item_id", [
        (1, late), (1, CLOSE), (2, late), (3, early), (4, late), (5, early), (6, early)])
    got = {r.month: tuple(r)[1:] for r in
           arrivals.revenue_restatements(items, orders, order_arrivals, item_arrivals).collect()}
    # In time are line 1 (its first copy came just as the month closed) and line
    # 5; late are lines 2 and 3 and line 9, whose arrival is unknown.
    assert got == {"2025-01": (Decimal(10), Decimal(36), Decimal(26), 3),
                   "2025-02": (Decimal(5), Decimal(5), Decimal(0), 0)}


def test_lines_exactly_at_the_limit_are_not_late(spark):
    t0 = dt.datetime(2025, 1, 1)
    items = spark.createDataFrame(
        [item(i, o, 1, 1) for i, o in [(1, 1), (2, 1), (2, 1), (3, 1), (4, None), (5, 9), (6, 1)]],
        RAW_ORDER_ITEMS)
    order_arrivals = _arrived(spark, "order_id", [(1, t0), (1, t0 - dt.timedelta(hours=1))])
    late = [(1, 23.0), (2, 23.5), (2, 99.0), (3, -5.0), (4, 99.0), (5, 99.0)]
    item_arrivals = _arrived(spark, "item_id", [(i, t0 + dt.timedelta(hours=h)) for i, h in late])
    got = arrivals.late_lines_report(items, order_arrivals, item_arrivals, hours=24).collect()
    assert [(r.item_id, r.delay_hours) for r in got] == [(2, 24.5)]


def test_backlog_of_a_day_adds_up_to_the_orders_seen_by_then(spark):
    day = dt.datetime(2025, 1, 1)
    at = [day + dt.timedelta(hours=h) for h in (0, 5, 30, 96)]
    folder = write_tables(
        spark, orders=[order(o, 1, "2025-01-01 00:00:00") for o in (1, 2)],
        status=[(1, "SHIPPED", at[1]), (1, " placed", at[0]), (1, "PLACED", at[3]),
                (2, "Placed", at[2]), (2, "Placed", at[2]), (3, "PLACED", at[0])])
    got = {(r.day.day, r.status): r.order_count
           for r in jobs.daily_order_backlog(spark, folder).collect()}
    assert got == {(d, s): n for d, placed, shipped in
                   [(1, 0, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 2, 0)]
                   for s, n in (("PLACED", placed), ("SHIPPED", shipped))}


def test_lifetime_value_beats_last_years_count(spark):
    folder = data_dir("sf0.01")
    now = exported_at(spark, folder)
    cut = now - dt.timedelta(days=365)
    dated = ShopTables(spark, folder).orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    placed, last_year = Counter(), Counter()
    for customer, when in dated.select("customer_id", "order_date").collect():
        placed[customer] += cut < when <= now
        last_year[customer] += cut - dt.timedelta(days=365) < when <= cut
    rows = jobs.customer_lifetime_value(spark, folder, cut).collect()
    model = sum(abs(r.expected_orders - placed[r.customer_id]) for r in rows)
    naive = sum(abs(last_year[r.customer_id] - placed[r.customer_id]) for r in rows)
    assert len(rows) > 1000 and model < 0.95 * naive
    total = sum(placed[r.customer_id] for r in rows)
    assert abs(sum(r.expected_orders for r in rows) - total) < 0.25 * total


def test_silence_never_raises_expected_orders():
    import numpy as np
    for rate in lifetime.COMMON_RATES:
        for loss in lifetime.SILENCES:
            expected = rate._replace(silence=loss).expected(
                3, 400.0, np.arange(0.0, 400.0), 700.0, 365)
            assert (np.diff(np.broadcast_to(expected, 400)) <= 0).all() and np.min(expected) > 0


def test_checks_agree_on_the_moment_of_the_export(spark):
    folder = data_dir("sf0.01")
    future = jobs.future_orders(spark, folder).count()
    report = {r.check: r.issue_count for r in jobs.issues_report(spark, folder).collect()}
    assert future > 0 and report["future_order"] == future


def test_a_stopped_refresh_goes_on_and_the_next_one_replaces_everything(spark, monkeypatch):
    folder, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="refresh-")

    def stop(*_):
        raise KeyboardInterrupt

    def fail(*_):
        raise ValueError("made up for the test")

    whole = publishing.SHOP_ANALYSES
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "SHOP_ANALYSES", [*whole[:2], ("stopped", stop)])
        refresh.analytics_refresh(spark, folder, out)
    orders = Versions(spark, f"{out}/table/orders")
    written = os.path.getmtime(f"{orders.path(1)}/_SUCCESS")
    first = refresh.analytics_refresh(spark, folder, out).collect()
    assert orders.versions() == [1] and os.path.getmtime(f"{orders.path(1)}/_SUCCESS") == written
    assert len(first) == 21 and {r.status for r in first} == {"ok"}
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "SHOP_ANALYSES", [("failing", fail), *whole[:1]])
        rows = {r.name: (r.status, r.row_count) for r in
                refresh.analytics_refresh(spark, folder, out).collect()}
    assert orders.versions() == [1, 2] and rows["failing"] == ("failed", None)
    assert rows["revenue_by_category"][0] == "ok"


def test_refreshed_analyses_read_published_tables_only(spark, monkeypatch):
    folder, out, read = data_dir("sf0.001"), tempfile.mkdtemp(prefix="refresh-"), []

    def noted(job):
        def run(*args, **options):
            result = job(*args, **options)
            read.extend(result.inputFiles())
            return result
        return run

    monkeypatch.setattr(refresh, "SHOP_ANALYSES",
                        [(name, noted(job)) for name, job in publishing.SHOP_ANALYSES[:4]])
    refresh.analytics_refresh(spark, folder, out)
    assert read and all(out in path for path in read)
    counts = spark.read.option("header", True).csv(
        publishing.latest_output(spark, f"{out}/issues/issues_report"))
    assert (Counter((r.check, r.table_name, int(r.issue_count)) for r in counts.collect())
            == Counter(map(tuple, jobs.issues_report(spark, folder).collect())))
    assert spark.table("orders").filter(F.col("order_id").isNull()).isEmpty()


def test_daily_revenue_is_updated_night_after_night(spark):
    folder, root = data_dir("sf0.01"), tempfile.mkdtemp(prefix="daily-")
    now = exported_at(spark, folder)
    for hours in (24 * 60, 24, 24):  # the last night is run twice
        changed = refresh.nightly_revenue_refresh(spark, folder, now - dt.timedelta(hours=hours), root)
        assert changed.filter("new_lines = 0").isEmpty()
    table = Counter(map(tuple, refresh.read_daily_revenue(spark, root).collect()))
    whole = refresh.nightly_revenue_refresh(spark, folder, dt.datetime(2000, 1, 1))
    assert table == Counter((r.order_day, r.revenue_after) for r in whole.collect())


def test_alerts_are_withdrawn_when_a_late_event_arrives(spark):
    t0, folder = dt.datetime(2025, 1, 1), tempfile.mkdtemp(prefix="log-")
    orders = spark.createDataFrame([order(o, 1, "2025-01-01 00:00:00") for o in (1, 2, 3)], RAW_ORDERS)
    days = [[(1, "placed", 0), (2, "PLACED", 0), (3, "PLACED", 1), (9, "PLACED", 8)],
            [(1, "SHIPPED", 2), (2, "PLACED", 3), (2, "SHIPPED", 9)]]
    seen = []
    for log in days:
        rows = [(o, s, t0 + dt.timedelta(days=d)) for o, s, d in log]
        spark.createDataFrame(rows, RAW_STATUS_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        streaming.run_until_caught_up(streaming.status_event_stream(
            spark, f"{folder}/log", f"{folder}/events", f"{folder}/progress"))
        alerts = overdue_orders(streaming.read_status_events(spark, f"{folder}/events"), orders)
        seen.append({r.order_id: r.waited_hours for r in alerts.collect()})
    # Order 3 has waited exactly seven days at first, which is not too long.
    assert seen == [{1: 192.0, 2: 192.0}, {2: 216.0, 3: 192.0}]
