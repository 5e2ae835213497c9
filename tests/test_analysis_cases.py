"""Boundary cases of the analyses, on small tables the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.jobs import analyses as jobs

from .shop import item, order, product, write_tables


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_orphan_lines_count_in_category_revenue_but_not_in_monthly(spark):
    folder = write_tables(
        spark, products=[product(1)],
        orders=[order(1, 5, "2025-01-10 10:00:00")],
        items=[item(1, 1, 1, 1, "10.00"), item(2, 99, 1, 1, "5.00"),
               item(2, 99, 1, 1, "5.00")])
    assert _rows(jobs.revenue_by_category(spark, folder), "category", "revenue") == [
        ("Home", Decimal("15.00"))]
    yoy = jobs.yoy_revenue(spark, folder).collect()
    assert [r.revenue for r in yoy] == [Decimal("10.000000")]


def test_top_customers_and_tiles_break_ties_by_lower_id(spark):
    orders = [order(i, i, "2025-01-10 10:00:00") for i in range(1, 6)]
    items = [item(i, i, 1, 1, p) for i, p in
             [(1, "50.00"), (2, "40.00"), (3, "40.00"), (4, "10.00"), (5, "5.00")]]
    folder = write_tables(spark, products=[product(1)], orders=orders, items=items)
    top = jobs.top_customers(spark, folder, n=2).collect()
    assert [r.customer_id for r in top] == [1, 2]
    tiles = _rows(jobs.customer_value_quartiles(spark, folder), "customer_id",
                  "quartile", "quartile_label")
    assert tiles == [(1, 1, "Platinum"), (2, 1, "Platinum"), (3, 2, "Gold"),
                     (4, 3, "Silver"), (5, 4, "Bronze")]


def test_never_delivered(spark):
    folder = write_tables(spark, orders=[
        order(1, 7, "2025-01-01 00:00:00", "RETURNED"),
        order(2, 8, "2025-01-01 00:00:00", "DELIVERED"),
        order(3, 8, "2025-01-02 00:00:00", "PLACED"),
        order(4, None, "2025-01-02 00:00:00", "PLACED"),
        order(5, 9, "2025-01-02 00:00:00", "delivered")])
    assert _rows(jobs.never_delivered_customers(spark, folder), "customer_id") == [
        (7,), (9,)]


def test_returns_and_return_rates(spark):
    folder = write_tables(spark, products=[product(1, category="A"),
                                           product(2, category="B"),
                                           product(3, category="C")],
                          items=[item(1, 1, 1, 2), item(2, 1, 1, -3), item(3, 1, 2, 2),
                                 item(4, 1, 2, -2), item(5, 1, 3, 0)])
    assert _rows(jobs.net_returned_products(spark, folder), "product_id", "purchased",
                 "returned") == [(1, 2, 3)]
    rates = dict(_rows(jobs.return_rate_by_category(spark, folder), "category",
                       "return_rate"))
    assert rates == {"A": 0.6, "B": 0.5, "C": None}


def test_rank_merges_namesakes_and_has_no_gaps(spark):
    folder = write_tables(
        spark,
        products=[product(1, "lamp a"), product(2, " Lamp A"), product(3, "Desk B"),
                  product(4, "Desk C"), product(5, "Sofa D")],
        items=[item(1, 1, 1, 1, "10.00"), item(2, 1, 2, 1, "10.00"),
               item(3, 1, 3, 1, "5.00"), item(4, 1, 4, 1, "5.00"),
               item(5, 1, 5, 1, "1.00")])
    ranks = _rows(jobs.product_rank_in_category(spark, folder), "product_name",
                  "rank_in_category")
    assert ranks == [("Desk B", 2), ("Desk C", 2), ("Lamp A", 1), ("Sofa D", 3)]


def test_gap_risk_average_boundary(spark):
    day = dt.datetime(2025, 1, 1)

    def at(days):
        return (day + dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
    folder = write_tables(spark, orders=[
        order(1, 1, at(0)),
        order(2, 2, at(0)), order(3, 2, at(30)), order(4, 2, at(60)),
        order(5, 3, at(0)), order(6, 3, at(30)),
        order(7, 3, (day + dt.timedelta(days=60, seconds=1)).strftime("%Y-%m-%d %H:%M:%S")),
        order(8, 3, "junk")])
    out = {r.order_id: r for r in jobs.order_gap_risk(spark, folder).collect()}
    assert out[1].risk_flag == "Normal" and out[1].days_gap is None
    assert {out[i].risk_flag for i in (2, 3, 4)} == {"Normal"}
    assert {out[i].risk_flag for i in (5, 6, 7, 8)} == {"At Risk"}
    assert out[8].previous_order_date is None
    assert out[5].previous_order_date is None and out[5].days_gap is None
    assert out[6].days_gap == 30.0


def test_spend_bands(spark):
    prices = ["4999.99", "5000.00", "10000.00", "10000.01", "-1.00"]
    orders = [order(i, i, "2025-02-01 00:00:00") for i in range(1, 6)]
    items = [item(i, i, 1, 1, p) for i, p in enumerate(prices, start=1)]
    folder = write_tables(spark, products=[product(1)], orders=orders, items=items)
    bands = _rows(jobs.monthly_spend_bands(spark, folder), "spend_category",
                  "customer_count")
    assert bands == [("High", 1), ("Low", 2), ("Medium", 2)]


def test_yoy_needs_a_prior_month_with_revenue(spark):
    folder = write_tables(
        spark, products=[product(1)],
        orders=[order(1, 1, "2024-01-05 00:00:00"), order(2, 1, "2025-01-05 00:00:00"),
                order(3, 1, "2025-02-05 00:00:00"), order(4, 1, "2024-03-05 00:00:00"),
                order(5, 1, "2025-03-05 00:00:00")],
        items=[item(1, 1, 1, 1, "100.00"), item(2, 2, 1, 1, "150.00"),
               item(3, 3, 1, 1, "10.00"), item(4, 4, 1, 0, "10.00"),
               item(5, 5, 1, 1, "10.00")])
    out = {(r.year, r.month): r.yoy_growth_percent
           for r in jobs.yoy_revenue(spark, folder).collect()}
    assert out[("2025", "01")] == 50.0
    assert out[("2025", "02")] is None
    assert out[("2025", "03")] is None


def test_category_shift_ties_take_the_lower_product(spark):
    folder = write_tables(
        spark, products=[product(1, category="Books"), product(2, category="Home")],
        orders=[order(1, 1, "2025-01-05 00:00:00")],
        items=[item(1, 1, 2, 1), item(2, 1, 1, 1)])
    out = jobs.category_shift(spark, folder).collect()
    assert [(r.first_category, r.last_category, r.category_shift) for r in out] == [
        ("Books", "Books", "No")]


def test_revenue_concentration_shares_ties(spark):
    orders = [order(i, i, "2025-01-05 00:00:00") for i in range(1, 5)]
    items = [item(i, i, 1, 1, p) for i, p in
             [(1, "60.00"), (2, "30.00"), (3, "30.00"), (4, "-20.00")]]
    folder = write_tables(spark, products=[product(1)], orders=orders, items=items)
    out = _rows(jobs.revenue_concentration(spark, folder), "customer_id",
                "cumulative_percent")
    assert out == [(1, 60.0), (2, 120.0), (3, 120.0), (4, 100.0)]


def test_cohorts_count_months_by_calendar(spark):
    customers = [(1, "A", None, dt.date(2025, 1, 31), "VIP"),
                 (2, "B", None, dt.date(2025, 1, 2), "VIP")]
    folder = write_tables(spark, customers=customers, orders=[
        order(1, 1, "2025-01-05 00:00:00"), order(2, 1, "2025-02-01 00:00:00"),
        order(3, 1, "2024-12-20 00:00:00")])
    out = _rows(jobs.cohort_retention(spark, folder), "cohort_month", "month_number",
                "active_customers", "total_customers", "retention_rate")
    assert out == [("2025-01", 0, 1, 2, 50.0), ("2025-01", 1, 1, 2, 50.0)]


def test_pairs_count_each_order_once(spark):
    folder = write_tables(
        spark, orders=[order(1, 1, "2025-01-05 00:00:00"),
                       order(2, 1, "2025-01-06 00:00:00")],
        items=[item(1, 1, 10, 1), item(2, 1, 10, 2), item(3, 1, 20, 1),
               item(4, 1, 30, -1), item(5, 2, 10, 1), item(6, 2, 20, 1),
               item(7, 99, 10, 1), item(8, 99, 20, 1)])
    assert _rows(jobs.product_pairs(spark, folder), "product_a", "product_b",
                 "times_bought_together") == [(10, 20, 2)]


def test_period_end_day_and_previous_range(spark):
    folder = write_tables(
        spark, products=[product(1)],
        orders=[order(1, 1, "2024-03-31 12:00:00"), order(2, 2, "2024-03-01 00:00:00")],
        items=[item(1, 1, 1, 1, "10.00"), item(2, 2, 1, 1, "5.00")])
    full = jobs.period_summary(spark, folder, "2024-03-01", "2024-03-31").collect()[0]
    assert (full.orders, full.revenue, full.customers) == (2, Decimal("15.00"), 2)
    cut = jobs.period_summary(spark, folder, "2024-03-01", "2024-03-31",
                              include_end_day=False).collect()[0]
    assert cut.orders == 1
    cmp = jobs.period_comparison(spark, folder, "2024-03-01", "2024-03-31").collect()[0]
    assert (cmp.prev_start, cmp.prev_end) == (dt.date(2024, 1, 30), dt.date(2024, 2, 29))
    assert cmp.prev_revenue == Decimal("0.00") and cmp.revenue_change_percent is None
    empty = jobs.period_summary(spark, folder, "2020-01-01", "2020-01-01").collect()[0]
    assert (empty.orders, empty.revenue, empty.customers) == (0, Decimal("0.00"), 0)


def test_report_requests_answer_valid_and_flag_invalid(spark):
    requests = [(1, " Monthly ", "2024-03-01", "2024-03-31"),
                (2, "yearly", "2024-03-01", "2024-03-31"),
                (3, "daily", "2024-02-30", "2024-03-01"),
                (4, "weekly", "2024-03-10", "2024-03-01"),
                (5, "daily", "2024-03-31", "2024-03-31"),
                (6, None, "2024-03-01", None)]
    folder = write_tables(
        spark, products=[product(1, "desk"), product(2, "lamp")], requests=requests,
        orders=[order(1, 1, "2024-03-31 12:00:00"), order(2, 2, "2024-02-15 00:00:00")],
        items=[item(1, 1, 1, 1, "10.00"), item(2, 1, 2, 2, "10.00"),
               item(3, 2, 1, 1, "5.00")])
    out = {r.request_id: r for r in jobs.period_report_requests(spark, folder).collect()}
    assert out[1].valid and out[1].report_type == "monthly"
    assert (out[1].orders, out[1].revenue, out[1].customers) == (1, Decimal("30.00"), 1)
    assert out[1].prev_revenue == Decimal("5.00")
    assert out[1].revenue_change_percent == 500.0
    assert out[1].top_products == ["Lamp", "Desk"]
    assert out[5].valid and out[5].orders == 1
    assert [out[i].valid for i in (2, 3, 4, 6)] == [False] * 4
    assert out[2].orders is None and out[2].top_products is None
    checked = {r.request_id: r.reason for r in
               jobs.report_request_validation(spark, folder).collect()}
    assert checked == {1: None, 2: "bad_type", 3: "bad_date", 4: "end_before_start",
                       5: None, 6: "bad_type"}
