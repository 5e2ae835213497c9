"""Runners for the batch analyses: each takes a session and the folder that
holds the raw tables, reads them with their declared schemas and returns the
result DataFrame. Parameters have the defaults a scheduled run would use. The
sixteen analyses of a refresh also take ``CleanTables`` instead of the folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (arrivals, baskets, customers, lifetime, periods, products,
                             quality, revenue, status)
from orderlens.sources.tables import CleanTables, ShopTables, exported_at, table_path

# Report range used when a period job is run without one: November 2025, the
# busiest month of the shop's calendar.
DEFAULT_REPORT_START = "2025-11-01"
DEFAULT_REPORT_END = "2025-11-30"
DEFAULT_PERIODIC_GRAIN = "weekly"
DEFAULT_PERIODIC_END = "2025-12-31"


def _t(spark: SparkSession, tables: str | CleanTables) -> ShopTables | CleanTables:
    """The tables of a folder of raw exports, or published ones as they are."""
    return tables if isinstance(tables, CleanTables) else ShopTables(spark, tables)


# Revenue -----------------------------------------------------------------

def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.revenue_by_category(t.lines, t.products)


def monthly_order_counts(spark: SparkSession, tables_dir: str, as_of=None,
                         months: int = 12) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.monthly_order_counts(t.dated_orders, as_of or exported_at(spark, tables_dir), months)


def regional_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.regional_running_revenue(t.order_lines, t.orders)


def yoy_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.yoy_revenue(t.order_lines, t.dated_orders)


def monthly_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.monthly_revenue_bridge(t.order_lines, t.dated_orders)


def monthly_average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.monthly_average_order_value(t.order_lines, t.dated_orders)


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.revenue_rollup(t.order_lines, t.orders, t.products)


def order_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.order_line_facts(t.order_lines, t.unkeyed_lines, t.orders, t.products,
                                    t.customers)


def monthly_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.monthly_status_mix(t.orders)


# Products ----------------------------------------------------------------

def net_returned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.net_returned_products(t.lines)


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.return_rate_by_category(t.lines, t.products)


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.product_rank_in_category(t.lines, t.products)


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.product_return_rates(t.lines)


def product_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.product_profit(t.lines, t.products)


def discount_cost_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return products.discount_cost_by_category(t.lines, t.products)


# Customers ---------------------------------------------------------------

def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.top_customers(t.order_lines, t.dated_orders, n)


def never_delivered_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.never_delivered_customers(t.orders)


def order_gap_risk(spark: SparkSession, tables_dir: str, days: float = 30) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.order_gap_risk(t.dated_orders, days, t.partitions)


def monthly_spend_bands(spark: SparkSession, tables_dir: str, low: float = 5000,
                        high: float = 10000) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.monthly_spend_bands(t.order_lines, t.dated_orders, low, high)


def customer_value_quartiles(spark: SparkSession, tables_dir: str, tiles: int = 4) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.customer_value_quartiles(t.order_lines, t.dated_orders, tiles)


def category_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.category_shift(t.order_lines, t.dated_orders, t.products)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.revenue_concentration(t.order_lines, t.dated_orders)


def cohort_retention(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.cohort_retention(t.customers, t.dated_orders, horizon)


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.customer_summary(t.customers, t.order_lines, t.dated_orders)


def rfm_segments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.rfm_segments(t.order_lines, t.dated_orders,
                                  as_of or exported_at(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return lifetime.customer_lifetime_value(t.order_lines, t.dated_orders,
                                            as_of or exported_at(spark, tables_dir))


def revenue_by_customer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.revenue_by_customer_type(t.customers, t.order_lines, t.dated_orders)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.repeat_purchase_rate(t.dated_orders, days)


# Baskets -----------------------------------------------------------------

def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.product_pairs(t.order_lines, t.dated_orders, t.partitions)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.basket_size_distribution(t.order_lines, t.dated_orders)


def product_pair_lift(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.product_pair_lift(t.order_lines, t.dated_orders, min_orders, t.partitions)


def top_pairs_per_product(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.top_pairs_per_product(t.order_lines, t.dated_orders, k, t.partitions)


def frequent_itemsets(spark: SparkSession, tables_dir: str,
                      min_support: float = 0.001) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.frequent_itemsets(t.order_lines, t.dated_orders, min_support)


def association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.001,
                      min_confidence: float = 0.2) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.association_rules(t.order_lines, t.dated_orders, min_support,
                                     min_confidence)


def product_similarity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.product_similarity(t.order_lines, t.dated_orders, k)


def product_bundle_components(spark: SparkSession, tables_dir: str,
                              min_orders: int = 5) -> DataFrame:
    t = _t(spark, tables_dir)
    return baskets.product_bundle_components(t.order_lines, t.dated_orders, min_orders, t.partitions)


# Cleaning and data quality -----------------------------------------------

def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).orders


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).products


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).lines


def normalize_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_order_dates(_t(spark, tables_dir).raw_orders)


def missing_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_customer_ids(_t(spark, tables_dir).raw_orders)


def normalize_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_product_names(_t(spark, tables_dir).raw_products)


def invalid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_emails(_t(spark, tables_dir).customers)


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.orphan_order_items(t.order_lines, t.unkeyed_lines, t.raw_orders)


def unknown_product_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.unknown_product_items(t.lines, t.raw_products)


def orphan_order_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.orphan_order_customers(t.orders, t.customers)


def invalid_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_discounts(_t(spark, tables_dir).lines)


def zero_quantity_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zero_quantity_items(_t(spark, tables_dir).lines)


def future_orders(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return quality.future_orders(_t(spark, tables_dir).orders,
                                 as_of or exported_at(spark, tables_dir))


def orphan_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.orphan_status_events(t.status_log, t.raw_orders)


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    profiles = [quality.column_profile(t.raw(name), name) for name in
                ("shop_customers", "shop_products", "shop_orders", "shop_order_items")]
    return reduce(DataFrame.union, profiles)


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.repeated_rows_report(t.raw_orders, t.raw_items, t.status_log)


def issues_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.issues_report(t.customers, t.raw_products, t.raw_orders,
                                 t.raw_items, as_of or exported_at(spark, tables_dir))


def validity_policy(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.validity_policy(t.order_lines, t.unkeyed_lines, t.orders,
                                   as_of or exported_at(spark, tables_dir))


# Arrivals ----------------------------------------------------------------

def _arrivals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(tables_dir, f"shop_{name}_arrivals"))
                 for name in ("order", "order_item"))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return arrivals.revenue_restatements(t.raw_items, t.orders, *_arrivals(spark, tables_dir))


def late_lines_report(spark: SparkSession, tables_dir: str, hours: float = 24) -> DataFrame:
    t = _t(spark, tables_dir)
    return arrivals.late_lines_report(t.raw_items, *_arrivals(spark, tables_dir), hours)


# Order status ------------------------------------------------------------

def daily_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return status.daily_order_backlog(t.raw_orders, t.status_log)


def delivery_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return status.delivery_lead_times(t.orders, t.status_log)


# Period reports ----------------------------------------------------------

def period_summary(spark: SparkSession, tables_dir: str, start_date=DEFAULT_REPORT_START,
                   end_date=DEFAULT_REPORT_END, include_end_day: bool = True) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.period_summary(t.order_lines, t.dated_orders, start_date, end_date, include_end_day)


def period_top_products(spark: SparkSession, tables_dir: str,
                        start_date=DEFAULT_REPORT_START, end_date=DEFAULT_REPORT_END,
                        include_end_day: bool = True) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.period_top_products(t.order_lines, t.dated_orders, t.products, start_date, end_date,
                                       include_end_day)


def previous_period_summary(spark: SparkSession, tables_dir: str,
                            start_date=DEFAULT_REPORT_START,
                            end_date=DEFAULT_REPORT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.previous_period_summary(t.order_lines, t.dated_orders, start_date, end_date)


def period_comparison(spark: SparkSession, tables_dir: str, start_date=DEFAULT_REPORT_START,
                      end_date=DEFAULT_REPORT_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.period_comparison(t.order_lines, t.dated_orders, start_date, end_date)


def periodic_report(spark: SparkSession, tables_dir: str,
                    grain: str = DEFAULT_PERIODIC_GRAIN, start_date=DEFAULT_REPORT_START,
                    end_date=DEFAULT_PERIODIC_END) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.periodic_report(t.order_lines, t.dated_orders, grain, start_date, end_date)


def report_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.report_request_validation(_t(spark, tables_dir).report_requests)


def period_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return periods.period_report_requests(t.report_requests, t.order_lines, t.dated_orders,
                                          t.products)
