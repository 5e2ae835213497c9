"""Column expressions: date and id parsing, name clean-up, email shape, money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import (is_valid_email, money, net_amount,
                                 normalize_product_name, parse_customer_id,
                                 parse_iso_date, parse_order_date, ratio,
                                 tile_of_position)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_order_dates_both_layouts_and_rejects(spark):
    values = ["2025-08-06 14:03:09", "06-08-2025", "6-8-2025", "2025-8-6 4:3:9",
              "31-02-2026", "2026-05-19", "junk", "", None, "N/A",
              "2024-13-01 00:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60",
              " 2025-08-06 14:03:09", "29-02-2024", "29-02-2023"]
    got = _one_column(spark, values, parse_order_date)
    assert got == [
        dt.datetime(2025, 8, 6, 14, 3, 9), dt.datetime(2025, 8, 6),
        dt.datetime(2025, 8, 6), dt.datetime(2025, 8, 6, 4, 3, 9),
        None, None, None, None, None, None, None, None, None, None,
        dt.datetime(2024, 2, 29), None]


def test_order_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _one_column(spark, ["2025-03-09 02:30:00"], parse_order_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2025, 3, 9, 2, 30)]


def test_customer_ids(spark):
    values = ["", None, "195", "195.0", " 195 ", "195.00", "\t7\n", "abc", "1.5",
              "-3", "99999999999999999999", "   "]
    got = _one_column(spark, values, parse_customer_id)
    assert got == [None, None, 195, 195, 195, 195, 7, None, None, None, None, None]


def test_product_names(spark):
    values = ["non-fiction o'neil 3d", "\tamilozo lamp\n", "GROSSA LAMP", "ミナ Desk",
              None, "  ", "ΣΟΦΑ HEADSET", "Non-Fiction O'Neil 3D", "éclair  x"]
    got = _one_column(spark, values, normalize_product_name)
    assert got == ["Non-Fiction O'Neil 3D", "Amilozo Lamp", "Grossa Lamp", "ミナ Desk",
                   None, "", "Σοφα Headset", "Non-Fiction O'Neil 3D", "Éclair  X"]
    twice = _one_column(spark, got, normalize_product_name)
    assert twice == got


def test_email_shape(spark):
    # Made-up addresses for the test.
    values = [None, "a@b", "a@@b.c", "a b@c.d", " A.B@C.D ", "ab.c", "a@b.", "x@y.z"]
    got = _one_column(spark, values, is_valid_email)
    assert got == [False, False, False, True, True, False, False, True]


def test_report_dates(spark):
    values = ["2024-03-01", " 2024-3-1 ", "2024/03/01", "2024-02-30", None, "24-03-01"]
    got = _one_column(spark, values, parse_iso_date)
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None]


def test_net_is_exact_decimal(spark):
    df = spark.createDataFrame(
        [(3, Decimal("19.99"), Decimal("12.50")), (-2, Decimal("5.00"), Decimal("110")),
         (1, None, Decimal("0")), (1, Decimal("1.00"), None)],
        "quantity int, unit_price decimal(12,2), discount_percent decimal(5,2)")
    out = df.select(net_amount().alias("net"))
    assert out.schema["net"].dataType.simpleString() == "decimal(33,6)"
    assert [r.net for r in out.collect()] == [
        Decimal("52.473750"), Decimal("1.000000"), None, None]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),)],
                               "v decimal(38,6)")
    assert [r[0] for r in df.select(money("v")).collect()] == [
        Decimal("2.35"), Decimal("-2.35")]


def test_ratio_rounds_exact_ties_up(spark):
    df = spark.createDataFrame([(3, 5), (1, 32), (0, 0), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(ratio("a", "b", 4)).collect()]
    assert got == [0.6, 0.0313, None, 0.3333]


@pytest.mark.parametrize("n,tiles", [(1, 4), (5, 4), (7, 4), (8, 4), (13, 5), (3, 5)])
def test_tile_arithmetic_matches_ntile(spark, n, tiles):
    from pyspark.sql import Window
    df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
    got = df.select(tile_of_position("pos", F.lit(n), tiles).alias("t"),
                    F.ntile(tiles).over(Window.orderBy("pos")).alias("expected"))
    assert all(r.t == r.expected for r in got.collect())


def test_order_dates_reject_a_trailing_line_break(spark):
    assert _one_column(spark, ["06-08-2025\n", "2025-08-06 14:03:09\r\n"], parse_order_date) == [None, None]


def test_ratios_of_very_large_amounts(spark):
    big = spark.range(1).select(F.lit("100000000000000000000").cast("decimal(38,6)").alias("v"))
    assert big.select(ratio("v", F.col("v") * 3)).first()[0] == 0.3333
    small = spark.createDataFrame([(-1.0, 8.0), (1.0, 0.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in small.select(ratio("a", "b", 2)).collect()] == [-0.13, None, None]
