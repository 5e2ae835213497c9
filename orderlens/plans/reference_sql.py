"""Reference SQL for DuckDB that states what the analyses return.

Each constant is one query over views named like the raw tables
(``shop_orders``, ``shop_order_items``, ...). The tests run them in DuckDB
next to the Spark jobs and compare the results; they are written for
clarity, not speed. Ratios are rounded half away from zero with integer
arithmetic so the rounding of exact ties does not depend on floating point.
"""

from __future__ import annotations

from orderlens.sources.schemas import RAW_TABLES

# Outer white space of any script, as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    runs = rf"regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+')"
    piece = (r"CASE WHEN regexp_matches(x, '^\p{L}') "
             r"THEN upper(x[1]) || lower(x[2:]) ELSE x END")
    joined = f"list_aggregate(list_transform({runs}, lambda x: {piece}), 'string_agg', '')"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE coalesce({joined}, '') END"


def _clean_name(expr: str) -> str:
    return _title(_strip(expr))


def _ratio(num: str, den: str, k: int) -> str:
    """num / den for non-negative integers, rounded half up to k digits."""
    scale = 10 ** k
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((CAST({num} AS HUGEINT) * {2 * scale} + ({den})) // "
            f"(2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {scale}.0 END")


def _dec_ratio(num: str, den: str, k: int = 2, mult: int = 1) -> str:
    """num * mult / den of decimals (scale <= 6), half away from zero to k digits."""
    n = f"CAST(round(({num}) * 1000000) AS HUGEINT) * {mult}"
    d = f"CAST(round(({den}) * 1000000) AS HUGEINT)"
    scale = 10 ** k
    mag = f"((abs({n})) * {2 * scale} + abs({d})) // (2 * abs({d}))"
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * {mag} AS DOUBLE) / {scale}.0 END")


def _pct_change(cur: str, prev: str, k: int = 2) -> str:
    """(cur - prev) * 100 / prev, dividing by the signed base."""
    return _dec_ratio(f"({cur}) - ({prev})", prev, k, 100)


_NET = "(quantity * unit_price * (100 - discount_percent) * 0.01)"
_GROSS = "(quantity * unit_price)"

_ISO_TS = r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"
_DMY = r"\d{1,2}-\d{1,2}-\d{4}"


def _num(expr: str, pattern: str, group: int) -> str:
    return f"CAST(regexp_extract({expr}, '{pattern}', {group}) AS INTEGER)"


def _parse_order_date(d: str) -> str:
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
    dmy = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
    iso_day = (f"TRY_CAST(printf('%04d-%02d-%02d', {_num(d, iso, 1)}, {_num(d, iso, 2)}, "
               f"{_num(d, iso, 3)}) AS DATE)")
    iso_secs = (f"({_num(d, iso, 4)} * 3600 + {_num(d, iso, 5)} * 60 + "
                f"{_num(d, iso, 6)})")
    dmy_day = (f"TRY_CAST(printf('%04d-%02d-%02d', {_num(d, dmy, 3)}, {_num(d, dmy, 2)}, "
               f"{_num(d, dmy, 1)}) AS DATE)")
    return (f"CASE WHEN regexp_full_match({d}, '{_ISO_TS}') "
            f"AND {_num(d, iso, 4)} < 24 AND {_num(d, iso, 5)} < 60 "
            f"AND {_num(d, iso, 6)} < 60 "
            f"THEN CAST({iso_day} AS TIMESTAMP) + to_seconds({iso_secs}) "
            f"WHEN regexp_full_match({d}, '{_DMY}') THEN CAST({dmy_day} AS TIMESTAMP) END")


def _parse_customer_id(c: str) -> str:
    t = _strip(c)
    return (rf"CASE WHEN regexp_full_match({t}, '\d+(\.0*)?') "
            rf"THEN TRY_CAST(regexp_extract({t}, '^(\d+)', 1) AS BIGINT) END")


def _parse_iso_date(c: str) -> str:
    t = _strip(c)
    pat = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    day = (f"TRY_CAST(printf('%04d-%02d-%02d', {_num(t, pat, 1)}, {_num(t, pat, 2)}, "
           f"{_num(t, pat, 3)}) AS DATE)")
    return rf"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN {day} END"


CLEAN = f"""
orders AS (
  SELECT order_id, {_parse_customer_id('customer_id')} AS customer_id,
         {_parse_order_date('order_date')} AS order_date, status, region_code
  FROM (SELECT DISTINCT * FROM shop_orders)
),
items AS (SELECT DISTINCT * FROM shop_order_items),
products AS (
  SELECT product_id, {_clean_name('product_name')} AS product_name, category,
         subcategory, cost_price
  FROM shop_products
),
sold AS (
  SELECT i.*, o.customer_id, o.order_date, o.region_code, {_NET} AS net
  FROM items i JOIN orders o USING (order_id)
)"""


def _with(body: str) -> str:
    return f"WITH {CLEAN}\n{body}"


# Cleaning -----------------------------------------------------------------

CLEAN_ORDERS_SQL = _with("SELECT * FROM orders")
CLEAN_ORDER_ITEMS_SQL = _with("SELECT * FROM items")
CLEAN_PRODUCTS_SQL = _with("SELECT * FROM products")
NORMALIZE_ORDER_DATES_SQL = f"""
SELECT order_id, order_date AS order_date_raw,
       {_parse_order_date('order_date')} AS order_date
FROM (SELECT DISTINCT order_id, order_date FROM shop_orders)"""
MISSING_CUSTOMER_IDS_SQL = f"""
SELECT order_id, customer_id AS customer_id_raw,
       {_parse_customer_id('customer_id')} AS customer_id,
       ({_parse_customer_id('customer_id')}) IS NULL AS missing
FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders)"""
NORMALIZE_PRODUCT_NAMES_SQL = f"""
SELECT product_id, product_name AS product_name_raw,
       {_clean_name('product_name')} AS product_name
FROM shop_products"""

_VALID_EMAIL = r"coalesce(regexp_full_match(email, '[^@]+@[^@]+\.[^@]+'), false)"
INVALID_EMAILS_SQL = f"SELECT customer_id, email FROM shop_customers WHERE NOT {_VALID_EMAIL}"

ORPHAN_ORDER_ITEMS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM shop_order_items) i
WHERE i.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"""
UNKNOWN_PRODUCT_ITEMS_SQL = """
SELECT DISTINCT item_id, order_id, product_id FROM shop_order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)"""
INVALID_DISCOUNTS_SQL = """
SELECT DISTINCT item_id, order_id, discount_percent FROM shop_order_items
WHERE discount_percent < 0 OR discount_percent > 100"""
ZERO_QUANTITY_ITEMS_SQL = """
SELECT DISTINCT item_id, order_id, product_id, quantity FROM shop_order_items
WHERE quantity = 0"""
FUTURE_ORDERS_SQL = _with("""
SELECT order_id, order_date FROM orders
WHERE order_date > (SELECT max(exported_at) FROM shop_export)""")
ORPHAN_ORDER_CUSTOMERS_SQL = _with("""
SELECT order_id, customer_id FROM orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)""")
_EVENTS = f"""
events AS (
  SELECT DISTINCT order_id, changed_at, upper({_strip('status')}) AS status
  FROM order_status_log
)"""
ORPHAN_STATUS_EVENTS_SQL = f"""
WITH {_EVENTS}
SELECT order_id, changed_at, status FROM events e
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id)"""
REPEATED_ROWS_REPORT_SQL = """
WITH k AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders GROUP BY order_id
  UNION ALL
  SELECT 'shop_order_items', count(*) FROM shop_order_items GROUP BY item_id
  UNION ALL
  SELECT 'order_status_log', count(*) FROM order_status_log GROUP BY order_id, changed_at
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS keys_repeated
FROM k GROUP BY table_name"""

ISSUES_REPORT_SQL = _with(f"""
SELECT 'missing_customer_id' AS "check", 'shop_orders' AS table_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS issue_count FROM orders
UNION ALL SELECT 'unparseable_order_date', 'shop_orders',
       count(*) FILTER (WHERE order_date IS NULL) FROM orders
UNION ALL SELECT 'future_order', 'shop_orders',
       count(*) FILTER (WHERE order_date > (SELECT max(exported_at) FROM shop_export))
       FROM orders
UNION ALL SELECT 'unknown_customer', 'shop_orders', count(*) FROM orders o
       WHERE customer_id IS NOT NULL AND NOT EXISTS
       (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'repeated_row', 'shop_orders',
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM orders)
UNION ALL SELECT 'invalid_email', 'shop_customers',
       count(*) FILTER (WHERE NOT {_VALID_EMAIL}) FROM shop_customers
UNION ALL SELECT 'untidy_product_name', 'shop_products', count(*) FROM shop_products
       WHERE product_name IS NOT NULL AND {_clean_name('product_name')} <> product_name
UNION ALL SELECT 'orphan_order_item', 'shop_order_items', count(*) FROM items i
       WHERE i.order_id IS NULL OR NOT EXISTS
       (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'unknown_product', 'shop_order_items', count(*) FROM items i
       WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'invalid_discount', 'shop_order_items',
       count(*) FILTER (WHERE discount_percent < 0 OR discount_percent > 100) FROM items
UNION ALL SELECT 'zero_quantity', 'shop_order_items',
       count(*) FILTER (WHERE quantity = 0) FROM items
UNION ALL SELECT 'repeated_row', 'shop_order_items',
       (SELECT count(*) FROM shop_order_items) - (SELECT count(*) FROM items)""")

VALIDITY_POLICY_SQL = _with(f"""
, flagged AS (
  SELECT i.*, o.order_id IS NOT NULL AS known,
         coalesce(o.order_date > (SELECT max(exported_at) FROM shop_export), false) AS future
  FROM items i LEFT JOIN orders o USING (order_id)
)
SELECT 'keep' AS policy, CAST(count(*) AS BIGINT) AS line_count,
       CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) AS net_revenue FROM flagged
UNION ALL
SELECT 'exclude', count(*), CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) FROM flagged
WHERE known AND NOT coalesce(discount_percent < 0 OR discount_percent > 100, false)
  AND quantity <> 0 AND NOT future
UNION ALL
SELECT 'cap', count(*), CAST(round(sum(quantity * unit_price
       * (100 - CASE WHEN discount_percent IS NOT NULL
                     THEN least(greatest(discount_percent, 0), 100) END) * 0.01), 2)
       AS DECIMAL(38,2))
FROM flagged""")

# Revenue -----------------------------------------------------------------

REVENUE_BY_CATEGORY_SQL = _with(f"""
SELECT p.category, CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) AS revenue
FROM items i JOIN shop_products p USING (product_id)
GROUP BY p.category""")

MONTHLY_ORDER_COUNTS_SQL = _with("""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS order_count
FROM orders
WHERE order_date >= (SELECT CAST(max(exported_at) AS DATE) - INTERVAL 12 MONTH FROM shop_export)
GROUP BY 1""")

REGIONAL_RUNNING_REVENUE_SQL = _with("""
, daily AS (
  SELECT region_code, CAST(order_date AS DATE) AS order_date,
         CAST(sum(net) AS DECIMAL(38,6)) AS daily_revenue
  FROM sold GROUP BY 1, 2
)
SELECT region_code, order_date, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY region_code
            ORDER BY order_date ASC NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6))
       AS running_total
FROM daily""")

YOY_REVENUE_SQL = _with(f"""
, m AS (
  SELECT strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month,
         CAST(sum(net) AS DECIMAL(38,6)) AS revenue
  FROM sold GROUP BY 1, 2
)
SELECT year, month, revenue, before AS prev_year_revenue,
       {_pct_change('revenue', 'before')} AS yoy_growth_percent
FROM (SELECT *, CASE WHEN year IS NOT NULL THEN max(revenue) OVER (
        PARTITION BY month ORDER BY CAST(year AS INTEGER) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
      ) END AS before FROM m)""")

MONTHLY_AVERAGE_ORDER_VALUE_SQL = _with("""
, v AS (SELECT order_id, order_date, sum(net) AS value FROM sold GROUP BY 1, 2)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(round(sum(value), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(CAST(sum(value) AS DECIMAL(38,6)) / CAST(count(*) AS DECIMAL(38,0)), 2)
            AS DECIMAL(38,2)) AS average_order_value
FROM v WHERE value IS NOT NULL GROUP BY 1""")

REVENUE_ROLLUP_SQL = _with("""
, l AS (
  SELECT strftime(s.order_date, '%Y-%m') AS month, s.region_code, p.category, s.net
  FROM sold s JOIN shop_products p USING (product_id)
)
SELECT CAST(3 - (grouping(month) + grouping(region_code) + grouping(category)) AS INTEGER)
         AS level, month, region_code, category,
       CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS line_count
FROM l GROUP BY ROLLUP (month, region_code, category)""")

MONTHLY_STATUS_MIX_SQL = _with(f"""
, c AS (SELECT strftime(order_date, '%Y-%m') AS month, status, count(*) AS n
        FROM orders GROUP BY 1, 2)
SELECT month, status, CAST(n AS BIGINT) AS order_count,
       {_ratio('n', 'sum(n) OVER (PARTITION BY month)', 4)} AS share
FROM c""")

# Products ----------------------------------------------------------------

_UNITS = """
  coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS purchased,
  coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS returned"""

NET_RETURNED_PRODUCTS_SQL = _with(f"""
SELECT product_id, CAST(purchased AS BIGINT) AS purchased,
       CAST(returned AS BIGINT) AS returned
FROM (SELECT product_id, {_UNITS} FROM items GROUP BY product_id)
WHERE returned > purchased""")

PRODUCT_RETURN_RATES_SQL = _with(f"""
SELECT product_id, CAST(purchased AS BIGINT) AS purchased,
       CAST(returned AS BIGINT) AS returned,
       {_ratio('returned', 'purchased + returned', 4)} AS return_rate
FROM (SELECT product_id, {_UNITS} FROM items GROUP BY product_id)""")

RETURN_RATE_BY_CATEGORY_SQL = _with(f"""
SELECT category, {_ratio('returned', 'purchased + returned', 4)} AS return_rate
FROM (SELECT p.category, {_UNITS}
      FROM items i JOIN shop_products p USING (product_id) GROUP BY p.category)""")

PRODUCT_RANK_IN_CATEGORY_SQL = _with("""
, r AS (
  SELECT p.category, p.product_name,
         CAST(sum(quantity * unit_price * (100 - discount_percent) * 0.01) AS DECIMAL(38,6))
           AS total_revenue
  FROM items i JOIN products p USING (product_id)
  GROUP BY 1, 2
)
SELECT category, product_name, total_revenue,
       CAST(dense_rank() OVER (PARTITION BY category
            ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_in_category
FROM r""")

DISCOUNT_COST_BY_CATEGORY_SQL = _with(f"""
SELECT p.category,
  CAST(round(sum({_GROSS}), 2) AS DECIMAL(38,2)) AS gross,
  CAST(round(sum(quantity * unit_price * discount_percent * 0.01)
       FILTER (WHERE discount_percent BETWEEN 0 AND 100), 2) AS DECIMAL(38,2)) AS discount,
  CAST(count(*) FILTER (WHERE discount_percent < 0 OR discount_percent > 100) AS BIGINT)
       AS invalid_discount_lines,
  CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) AS net_revenue
FROM items i JOIN shop_products p USING (product_id)
GROUP BY p.category""")

# Customers ---------------------------------------------------------------

_CUSTOMER_NET = """
cnet AS (
  SELECT customer_id, CAST(sum(net) AS DECIMAL(38,6)) AS total_value
  FROM sold WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

TOP_CUSTOMERS_SQL = _with(f"""
, {_CUSTOMER_NET}
SELECT customer_id, CAST(round(total_value, 2) AS DECIMAL(38,2)) AS total_value
FROM cnet WHERE total_value IS NOT NULL
ORDER BY round(total_value, 2) DESC, customer_id ASC LIMIT 10""")

NEVER_DELIVERED_CUSTOMERS_SQL = _with("""
SELECT customer_id FROM orders WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) FILTER (WHERE status = 'DELIVERED') = 0""")

ORDER_GAP_RISK_SQL = _with("""
, g AS (
  SELECT order_id, customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id
                               ORDER BY order_date ASC NULLS FIRST, order_id) AS previous_order_date
  FROM orders WHERE customer_id IS NOT NULL
), d AS (
  SELECT *, (epoch(order_date) - epoch(previous_order_date)) / 86400.0 AS days_gap FROM g
)
SELECT order_id, customer_id, order_date, previous_order_date, days_gap,
       CASE WHEN avg(days_gap) OVER (PARTITION BY customer_id) > 30 THEN 'At Risk'
            ELSE 'Normal' END AS risk_flag
FROM d""")

MONTHLY_SPEND_BANDS_SQL = _with("""
, s AS (
  SELECT customer_id, strftime(order_date, '%Y-%m') AS month, sum(net) AS spend
  FROM sold WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT month, CASE WHEN spend > 10000 THEN 'High' WHEN spend >= 5000 THEN 'Medium'
                   ELSE 'Low' END AS spend_category,
       CAST(count(*) AS BIGINT) AS customer_count
FROM s GROUP BY 1, 2""")

CUSTOMER_VALUE_QUARTILES_SQL = _with(f"""
, {_CUSTOMER_NET}
, t AS (
  SELECT customer_id, total_value,
         CAST(ntile(4) OVER (ORDER BY total_value DESC NULLS LAST, customer_id ASC)
              AS INTEGER) AS quartile
  FROM cnet
)
SELECT customer_id, total_value, quartile,
       CASE quartile WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver'
                     WHEN 4 THEN 'Bronze' END AS quartile_label
FROM t""")

CATEGORY_SHIFT_SQL = _with("""
, l AS (
  SELECT s.customer_id, s.order_date, s.product_id, p.category
  FROM sold s JOIN shop_products p USING (product_id)
  WHERE s.customer_id IS NOT NULL
), r AS (
  SELECT customer_id, category,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY order_date ASC NULLS FIRST, product_id ASC) AS f,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY order_date DESC NULLS LAST, product_id ASC) AS b
  FROM l
)
SELECT a.customer_id, a.category AS first_category, z.category AS last_category,
       CASE WHEN a.category IS NOT NULL AND z.category IS NOT NULL
                 AND a.category <> z.category THEN 'Yes' ELSE 'No' END AS category_shift
FROM r a JOIN r z ON a.customer_id = z.customer_id AND a.f = 1 AND z.b = 1""")

REVENUE_CONCENTRATION_SQL = _with(f"""
, {_CUSTOMER_NET}
, c AS (
  SELECT customer_id, total_value AS revenue,
         CAST(sum(total_value) OVER (ORDER BY total_value DESC
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6))
           AS cumulative_revenue,
         sum(total_value) OVER () AS total
  FROM cnet WHERE total_value IS NOT NULL
)
SELECT customer_id, revenue, cumulative_revenue,
       {_dec_ratio('cumulative_revenue', 'total', 2, 100)}
         AS cumulative_percent
FROM c""")

COHORT_RETENTION_SQL = _with(f"""
, reg AS (
  SELECT customer_id, strftime(registration_date, '%Y-%m') AS cohort_month,
         year(registration_date) * 12 + month(registration_date) AS reg_index
  FROM shop_customers WHERE registration_date IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS total FROM reg GROUP BY 1),
act AS (
  SELECT r.cohort_month,
         CAST(year(o.order_date) * 12 + month(o.order_date) - r.reg_index AS INTEGER)
           AS month_number,
         count(DISTINCT r.customer_id) AS active
  FROM orders o JOIN reg r USING (customer_id)
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_number, CAST(a.active AS BIGINT) AS active_customers,
       CAST(s.total AS BIGINT) AS total_customers,
       {_ratio('a.active * 100', 's.total', 2)} AS retention_rate
FROM act a JOIN sizes s USING (cohort_month)
WHERE a.month_number BETWEEN 0 AND 3""")

REVENUE_BY_CUSTOMER_TYPE_SQL = _with("""
SELECT c.customer_type, CAST(count(DISTINCT s.customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders,
       CAST(round(sum(s.net), 2) AS DECIMAL(38,2)) AS revenue
FROM sold s JOIN shop_customers c USING (customer_id)
GROUP BY c.customer_type""")

REPEAT_PURCHASE_RATE_SQL = _with(f"""
, d AS (SELECT customer_id, order_date FROM orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first FROM d GROUP BY 1),
r AS (
  SELECT f.customer_id, f.first,
         EXISTS (SELECT 1 FROM d WHERE d.customer_id = f.customer_id
                 AND d.order_date > f.first
                 AND d.order_date <= f.first + to_seconds(90 * 86400)) AS repeats
  FROM f
)
SELECT strftime(first, '%Y-%m') AS first_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE repeats) AS BIGINT) AS repeaters,
       {_ratio('count(*) FILTER (WHERE repeats)', 'count(*)', 4)} AS repeat_rate
FROM r GROUP BY 1""")

CUSTOMER_SUMMARY_SQL = _with(f"""
, {_CUSTOMER_NET}
, t AS (
  SELECT customer_id,
         ntile(4) OVER (ORDER BY total_value DESC NULLS LAST, customer_id ASC) AS q
  FROM cnet
), os AS (
  SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date
  FROM orders WHERE customer_id IS NOT NULL GROUP BY 1
), ls AS (
  SELECT customer_id, CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net_value,
         sum(-quantity) FILTER (WHERE quantity < 0) AS returned
  FROM sold WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, CAST(coalesce(os.order_count, 0) AS BIGINT) AS order_count,
       os.first_order_date, os.last_order_date, ls.net_value,
       CAST(coalesce(ls.returned, 0) AS BIGINT) AS returned_units,
       {_VALID_EMAIL.replace('email', 'c.email')} AS email_valid,
       CASE t.q WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver'
                WHEN 4 THEN 'Bronze' END AS quartile_label
FROM shop_customers c LEFT JOIN os USING (customer_id) LEFT JOIN ls USING (customer_id)
LEFT JOIN t USING (customer_id)""")

RFM_SEGMENTS_SQL = _with("""
, e AS (
  SELECT order_id, customer_id, order_date FROM orders
  WHERE customer_id IS NOT NULL
    AND order_date <= (SELECT max(exported_at) FROM shop_export)
), v AS (
  SELECT e.order_id, e.customer_id, e.order_date, sum(s.net) AS net
  FROM e LEFT JOIN sold s USING (order_id) GROUP BY 1, 2, 3
), m AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(order_date) AS DATE),
              (SELECT CAST(max(exported_at) AS DATE) FROM shop_export)) AS INTEGER)
           AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(coalesce(sum(net), 0) AS DECIMAL(38,6)) AS monetary
  FROM v GROUP BY 1
), s AS (
  SELECT *,
    CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, customer_id ASC) AS INTEGER) AS r_score,
    CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id ASC) AS INTEGER) AS f_score,
    CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id ASC) AS INTEGER) AS m_score
  FROM m
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
          AS segment
FROM s""")

# Baskets -----------------------------------------------------------------

_BASKETS = """
baskets AS (
  SELECT DISTINCT order_id, product_id FROM items i
  WHERE quantity > 0 AND EXISTS (SELECT 1 FROM orders o WHERE o.order_id = i.order_id)
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)"""

PRODUCT_PAIRS_SQL = _with(f"""
, {_BASKETS}
SELECT product_a, product_b, CAST(together AS BIGINT) AS times_bought_together FROM pairs""")

BASKET_SIZE_DISTRIBUTION_SQL = _with("""
, s AS (
  SELECT i.order_id, count(DISTINCT CASE WHEN quantity > 0 THEN product_id END) AS size
  FROM items i JOIN orders o USING (order_id) GROUP BY 1
)
SELECT CAST(size AS BIGINT) AS basket_size, CAST(count(*) AS BIGINT) AS order_count
FROM s GROUP BY 1""")

PRODUCT_PAIR_LIFT_SQL = _with(f"""
, {_BASKETS}
, c AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT product_a, product_b, CAST(together AS BIGINT) AS together,
       together / total.n AS support,
       together / ca.n AS confidence_a_to_b,
       together / cb.n AS confidence_b_to_a,
       together * total.n / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b,
     total
WHERE together >= 2""")

TOP_PAIRS_PER_PRODUCT_SQL = _with(f"""
, {_BASKETS}
, both_ways AS (
  SELECT product_a AS product_id, product_b AS partner_id, together FROM pairs
  UNION ALL SELECT product_b, product_a, together FROM pairs
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY together DESC, partner_id ASC) AS rank
  FROM both_ways
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, partner_id,
       CAST(together AS BIGINT) AS together
FROM r WHERE rank <= 5""")

PRODUCT_SIMILARITY_SQL = _with("""
, b AS (SELECT DISTINCT customer_id, product_id FROM sold
        WHERE customer_id IS NOT NULL AND quantity > 0),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
s AS (
  SELECT x.product_id AS p, y.product_id AS q, count(*) AS shared
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
  GROUP BY 1, 2
), sc AS (
  SELECT p, q, shared, shared / sqrt(CAST(np.buyers AS DOUBLE) * nq.buyers) AS sim
  FROM s JOIN n np ON np.product_id = p JOIN n nq ON nq.product_id = q
), both_ways AS (
  SELECT p AS product_id, q AS similar_id, sim, shared FROM sc
  UNION ALL SELECT q, p, sim, shared FROM sc
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY sim DESC, similar_id ASC) AS rank
  FROM both_ways
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, similar_id, sim AS similarity,
       CAST(shared AS BIGINT) AS shared_buyers
FROM r WHERE rank <= 10""")

# Order status ------------------------------------------------------------

ORDER_STATUS_UPSERT_SQL = f"""
WITH {_EVENTS},
o AS (SELECT DISTINCT order_id, status FROM shop_orders),
k AS (SELECT e.* FROM events e WHERE e.order_id IN (SELECT order_id FROM o)),
a AS (SELECT order_id, arg_max(status, changed_at) AS st, max(changed_at) AS at,
             count(*) AS n FROM k GROUP BY 1)
SELECT o.order_id, coalesce(a.st, o.status) AS current_status,
       a.at AS status_changed_at, CAST(coalesce(a.n, 0) AS BIGINT) AS event_count
FROM o LEFT JOIN a USING (order_id)"""

DELIVERY_LEAD_TIMES_SQL = _with(f"""
, {_EVENTS}
, k AS (SELECT e.* FROM events e WHERE e.order_id IN (SELECT order_id FROM orders)),
p AS (
  SELECT order_id, min(changed_at) FILTER (WHERE status = 'PLACED') AS placed,
         min(changed_at) FILTER (WHERE status = 'DELIVERED') AS delivered
  FROM k GROUP BY 1
), l AS (
  SELECT order_id, (epoch(delivered) - epoch(placed)) / 3600.0 AS h FROM p
  WHERE placed IS NOT NULL AND delivered IS NOT NULL
)
SELECT o.region_code, strftime(o.order_date, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS delivered_orders, avg(h) AS avg_lead_hours,
       max(h) AS max_lead_hours
FROM l JOIN orders o USING (order_id) GROUP BY 1, 2""")

# Period reports ------------------------------------------------------------

REPORT_REQUEST_VALIDATION_SQL = f"""
WITH r AS (
  SELECT request_id, lower({_strip('report_type')}) AS report_type,
         {_parse_iso_date('start_date')} AS start_date,
         {_parse_iso_date('end_date')} AS end_date
  FROM report_requests
), c AS (
  SELECT *, CASE WHEN NOT coalesce(report_type IN ('daily', 'weekly', 'monthly'), false)
                   THEN 'bad_type'
                 WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
                 WHEN end_date < start_date THEN 'end_before_start' END AS reason
  FROM r
)
SELECT request_id, report_type, start_date, end_date, reason IS NULL AS valid, reason
FROM c"""


def period_summary_sql(start: str, end: str) -> str:
    """Orders, revenue and customers from ``start`` to ``end`` inclusive."""
    return _with(f"""
, f AS (
  SELECT order_id, customer_id, sum(net) AS net FROM sold
  WHERE order_date >= DATE '{start}' AND order_date < DATE '{end}' + INTERVAL 1 DAY
  GROUP BY 1, 2
)
SELECT CAST(count(*) AS BIGINT) AS orders,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round(sum(net), 2) END AS DECIMAL(38,2))
         AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM f""")


def period_top_products_sql(start: str, end: str) -> str:
    """The three clean product names with the highest gross revenue."""
    return _with(f"""
, g AS (
  SELECT p.product_name, sum({_GROSS}) AS gross
  FROM sold s JOIN products p USING (product_id)
  WHERE s.order_date >= DATE '{start}' AND s.order_date < DATE '{end}' + INTERVAL 1 DAY
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY gross DESC NULLS LAST,
                               product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, CAST(round(gross, 2) AS DECIMAL(38,2)) AS gross_revenue
FROM g ORDER BY gross DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 3""")


def previous_period_summary_sql(start: str, end: str, prev_start: str,
                                prev_end: str) -> str:
    inner = period_summary_sql(prev_start, prev_end)
    return (f"SELECT DATE '{prev_start}' AS prev_start, DATE '{prev_end}' AS prev_end, "
            f"* FROM ({inner})")


def period_comparison_sql(start: str, end: str, prev_start: str, prev_end: str) -> str:
    cur = period_summary_sql(start, end)
    prev = period_summary_sql(prev_start, prev_end)
    return f"""
SELECT c.orders, c.revenue, c.customers, DATE '{prev_start}' AS prev_start,
       DATE '{prev_end}' AS prev_end, p.revenue AS prev_revenue,
       {_pct_change('c.revenue', 'p.revenue')} AS revenue_change_percent
FROM ({cur}) c, ({prev}) p"""


def periodic_report_sql(unit: str, start: str, end: str) -> str:
    """Per calendar bucket of ``unit`` ('day', 'week', 'month')."""
    return _with(f"""
, cal AS (
  SELECT CAST(b AS DATE) AS period_start
  FROM range(date_trunc('{unit}', DATE '{start}'),
             date_trunc('{unit}', DATE '{end}') + INTERVAL 1 {unit},
             INTERVAL 1 {unit}) t(b)
), f AS (
  SELECT CAST(date_trunc('{unit}', order_date) AS DATE) AS bucket, order_id,
         customer_id, sum(net) AS net
  FROM sold WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
), b AS (
  SELECT bucket, count(*) AS orders, sum(net) AS net,
         count(DISTINCT customer_id) AS customers
  FROM f GROUP BY 1
), rows AS (
  SELECT cal.period_start,
         coalesce(cur.orders, 0) AS orders,
         CAST(CASE WHEN coalesce(cur.orders, 0) = 0 THEN 0 ELSE round(cur.net, 2) END
              AS DECIMAL(38,2)) AS revenue,
         coalesce(cur.customers, 0) AS customers,
         CAST(CASE WHEN coalesce(prev.orders, 0) = 0 THEN 0 ELSE round(prev.net, 2) END
              AS DECIMAL(38,2)) AS prev_revenue
  FROM cal LEFT JOIN b cur ON cur.bucket = cal.period_start
  LEFT JOIN b prev ON prev.bucket = CAST(cal.period_start - INTERVAL 1 {unit} AS DATE)
)
SELECT period_start, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(customers AS BIGINT) AS customers,
       {_pct_change('revenue', 'prev_revenue')} AS change_percent
FROM rows""")


PERIOD_REPORT_REQUESTS_SQL = _with(f"""
, req AS ({REPORT_REQUEST_VALIDATION_SQL}),
v AS (
  SELECT request_id, start_date, end_date,
         CAST(start_date - INTERVAL 1 DAY AS DATE) AS prev_end,
         CAST(start_date - INTERVAL 1 DAY AS DATE)
           - CAST(date_diff('day', start_date, end_date) AS INTEGER) AS prev_start
  FROM req WHERE valid
),
f AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS day, sum(net) AS net
  FROM sold WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
),
cur AS (
  SELECT v.request_id, count(*) AS orders, sum(f.net) AS net,
         count(DISTINCT f.customer_id) AS customers
  FROM v JOIN f ON f.day BETWEEN v.start_date AND v.end_date GROUP BY 1
),
prev AS (
  SELECT v.request_id, count(*) AS orders, sum(f.net) AS net
  FROM v JOIN f ON f.day BETWEEN v.prev_start AND v.prev_end GROUP BY 1
),
g AS (
  SELECT CAST(s.order_date AS DATE) AS day, p.product_name, sum({_GROSS}) AS gross
  FROM sold s JOIN products p USING (product_id)
  WHERE s.order_date IS NOT NULL GROUP BY 1, 2
),
names AS (
  SELECT v.request_id, g.product_name, sum(g.gross) AS gross
  FROM v JOIN g ON g.day BETWEEN v.start_date AND v.end_date GROUP BY 1, 2
),
tops AS (
  SELECT request_id,
         list(product_name ORDER BY gross DESC NULLS LAST, product_name ASC NULLS LAST)[1:3]
           AS top
  FROM names GROUP BY 1
),
rows AS (
  SELECT r.request_id, r.valid, r.report_type, r.start_date, r.end_date,
         v.prev_start, v.prev_end,
         coalesce(cur.orders, 0) AS orders,
         CAST(CASE WHEN coalesce(cur.orders, 0) = 0 THEN 0 ELSE round(cur.net, 2) END
              AS DECIMAL(38,2)) AS revenue,
         coalesce(cur.customers, 0) AS customers,
         CAST(CASE WHEN coalesce(prev.orders, 0) = 0 THEN 0 ELSE round(prev.net, 2) END
              AS DECIMAL(38,2)) AS prev_revenue,
         coalesce(tops.top, CAST([] AS VARCHAR[])) AS top_products
  FROM req r LEFT JOIN v USING (request_id) LEFT JOIN cur USING (request_id)
  LEFT JOIN prev USING (request_id) LEFT JOIN tops USING (request_id)
)
SELECT request_id, valid, report_type, start_date, end_date,
       CASE WHEN valid THEN CAST(orders AS BIGINT) END AS orders,
       CASE WHEN valid THEN revenue END AS revenue,
       CASE WHEN valid THEN CAST(customers AS BIGINT) END AS customers,
       CASE WHEN valid THEN prev_start END AS prev_start,
       CASE WHEN valid THEN prev_end END AS prev_end,
       CASE WHEN valid THEN prev_revenue END AS prev_revenue,
       CASE WHEN valid THEN {_pct_change('revenue', 'prev_revenue')} END
         AS revenue_change_percent,
       CASE WHEN valid THEN top_products END AS top_products
FROM rows""")


STREAM_REGIONAL_DAILY_REVENUE_SQL = _with("""
SELECT region_code, CAST(order_date AS DATE) AS order_date,
       CAST(sum(net) AS DECIMAL(38,6)) AS daily_revenue
FROM sold GROUP BY 1, 2""")

STREAM_ISSUE_COUNTS_SQL = f"""
SELECT * FROM ({ISSUES_REPORT_SQL}) AS issues
WHERE NOT ("check" IN ('unknown_customer', 'invalid_email', 'untidy_product_name',
                       'unknown_product'))"""

ISSUES_REPORT_TEXT_SQL = f"""
SELECT CASE "check"
         WHEN 'missing_customer_id' THEN 'Orders with missing customer_id'
         WHEN 'invalid_email' THEN 'Invalid emails found'
         WHEN 'orphan_order_item' THEN 'order_items with invalid order_id'
         ELSE table_name || ' ' || "check" END
       || ': ' || CAST(issue_count AS VARCHAR) AS line
FROM ({ISSUES_REPORT_SQL}) AS issues"""

CLEAN_LOAD_SQL = """
SELECT 'customers' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS row_count
FROM shop_customers
UNION ALL SELECT 'products', count(DISTINCT product_id) FROM shop_products
UNION ALL SELECT 'orders', count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'order_items', count(DISTINCT item_id) FROM shop_order_items"""

ORDER_ITEMS_CSV_ROUND_TRIP_SQL = "SELECT * FROM shop_order_items"

# The sixteen exported analyses, in export order.
_EXPORTED = [
    ("revenue_by_category", REVENUE_BY_CATEGORY_SQL),
    ("top_customers", TOP_CUSTOMERS_SQL),
    ("monthly_order_counts", MONTHLY_ORDER_COUNTS_SQL),
    ("never_delivered_customers", NEVER_DELIVERED_CUSTOMERS_SQL),
    ("net_returned_products", NET_RETURNED_PRODUCTS_SQL),
    ("return_rate_by_category", RETURN_RATE_BY_CATEGORY_SQL),
    ("regional_running_revenue", REGIONAL_RUNNING_REVENUE_SQL),
    ("product_rank_in_category", PRODUCT_RANK_IN_CATEGORY_SQL),
    ("order_gap_risk", ORDER_GAP_RISK_SQL),
    ("monthly_spend_bands", MONTHLY_SPEND_BANDS_SQL),
    ("customer_value_quartiles", CUSTOMER_VALUE_QUARTILES_SQL),
    ("yoy_revenue", YOY_REVENUE_SQL),
    ("category_shift", CATEGORY_SHIFT_SQL),
    ("revenue_concentration", REVENUE_CONCENTRATION_SQL),
    ("cohort_retention", COHORT_RETENTION_SQL),
    ("product_pairs", PRODUCT_PAIRS_SQL),
]

EXPORT_ANALYSES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, 'ok' AS status, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM ({query}) AS q{i}" for i, (name, query) in enumerate(_EXPORTED))


ORDER_LINE_FACTS_SQL = _with("""
SELECT i.item_id, i.order_id, i.product_id, o.customer_id, o.order_date, o.status,
       o.region_code, p.product_name, p.category, c.customer_type, i.quantity,
       i.unit_price, i.discount_percent,
       CAST(i.quantity * i.unit_price AS DECIMAL(38,6)) AS gross,
       CAST(i.quantity * i.unit_price * (100 - i.discount_percent) * 0.01
            AS DECIMAL(38,6)) AS net
FROM items i LEFT JOIN orders o USING (order_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id""")

ANALYTICS_REFRESH_SQL = f"""
SELECT 'table' AS kind, table_name AS name, 'ok' AS status, row_count FROM ({CLEAN_LOAD_SQL})
UNION ALL
SELECT 'issues', 'issues_report', 'ok', 12
UNION ALL
SELECT 'analysis', analysis, status, row_count FROM ({EXPORT_ANALYSES_SQL})"""

_FIRST_ARRIVALS = """
, order_first AS (SELECT order_id, min(arrived_at) AS at FROM shop_order_arrivals GROUP BY order_id),
item_first AS (SELECT item_id, min(arrived_at) AS at FROM shop_order_item_arrivals GROUP BY item_id)"""

LATE_LINES_REPORT_SQL = _with(f"""{_FIRST_ARRIVALS}
SELECT i.item_id, i.order_id, o.at AS order_arrived_at, l.at AS line_arrived_at,
       epoch_us(l.at - o.at) / 3600000000.0 AS delay_hours
FROM items i, order_first o, item_first l
WHERE i.order_id = o.order_id AND i.item_id = l.item_id AND l.at > o.at + INTERVAL 24 HOUR""")

REVENUE_RESTATEMENTS_SQL = _with(f"""{_FIRST_ARRIVALS}
, known AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, coalesce({_NET}, 0) AS net,
         coalesce(f.at <= close AND l.at <= close, false) AS in_time
  FROM items i JOIN (SELECT *, date_trunc('month', order_date) + INTERVAL 1 MONTH AS close
                     FROM orders WHERE order_date IS NOT NULL) o USING (order_id)
  LEFT JOIN order_first f USING (order_id) LEFT JOIN item_first l USING (item_id)
)
SELECT month, CAST(coalesce(sum(net) FILTER (in_time), 0) AS DECIMAL(38,6)) AS closing_revenue,
       CAST(sum(net) AS DECIMAL(38,6)) AS current_revenue,
       CAST(coalesce(sum(net) FILTER (NOT in_time), 0) AS DECIMAL(38,6)) AS restatement,
       count(*) FILTER (NOT in_time) AS late_lines
FROM known GROUP BY month""")

DAILY_ORDER_BACKLOG_SQL = """
WITH events AS (
  SELECT DISTINCT order_id, upper(trim(status)) AS status, changed_at FROM order_status_log
  WHERE order_id IN (SELECT order_id FROM shop_orders)
), stays AS (
  SELECT status, CAST(changed_at AS DATE) AS since,
         lead(CAST(changed_at AS DATE)) OVER (PARTITION BY order_id ORDER BY changed_at) AS until
  FROM events
), days AS (
  SELECT CAST(unnest(generate_series(min(since), max(since), INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT day, k.status, count(s.since) AS order_count
FROM days CROSS JOIN (SELECT DISTINCT status FROM stays) k
LEFT JOIN stays s ON s.status = k.status AND s.since <= day AND coalesce(s.until > day, true)
GROUP BY day, k.status"""

NIGHTLY_REVENUE_REFRESH_SQL = _with(f"""{_FIRST_ARRIVALS}
, known AS (
  SELECT CAST(o.order_date AS DATE) AS order_day, coalesce({_NET}, 0) AS net,
         coalesce(greatest(f.at, l.at) <= (SELECT max(exported_at) - INTERVAL 24 HOUR FROM shop_export)
                  AND f.at IS NOT NULL AND l.at IS NOT NULL, false) AS old
  FROM items i JOIN orders o USING (order_id)
  LEFT JOIN order_first f USING (order_id) LEFT JOIN item_first l USING (item_id)
)
SELECT order_day, count(*) FILTER (NOT old) AS new_lines,
       CAST(coalesce(sum(net) FILTER (old), 0) AS DECIMAL(38,6)) AS revenue_before,
       CAST(sum(net) AS DECIMAL(38,6)) AS revenue_after
FROM known GROUP BY order_day HAVING count(*) FILTER (NOT old) > 0""")

QUARANTINE_LOAD_SQL = _with("""
, judged AS (
  SELECT i.*, list_filter([
      CASE WHEN o.order_date > (SELECT max(exported_at) FROM shop_export) THEN 'future_order' END,
      CASE WHEN discount_percent NOT BETWEEN 0 AND 100 THEN 'invalid_discount' END,
      CASE WHEN o.order_id IS NULL THEN 'orphan_order_item' END,
      CASE WHEN quantity = 0 THEN 'zero_quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM items i LEFT JOIN orders o USING (order_id)
)
SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent, reasons
FROM judged WHERE len(reasons) > 0""")

PRODUCT_PROFIT_SQL = _with(f"""
, sums AS (
  SELECT product_id, sum(quantity) AS units, sum({_NET}) AS net,
         sum(quantity) * any_value(p.cost_price) AS cost
  FROM items JOIN shop_products p USING (product_id)
  WHERE unit_price IS NOT NULL AND discount_percent IS NOT NULL GROUP BY product_id
)
SELECT product_id, {_clean_name('product_name')} AS product_name, category,
       CAST(units AS BIGINT) AS units, CAST(net AS DECIMAL(38,6)) AS net_revenue,
       CAST(cost AS DECIMAL(38,2)) AS cost, CAST(net - cost AS DECIMAL(38,6)) AS profit,
       {_dec_ratio('net - cost', 'net', 2, 100)} AS margin_percent
FROM sums JOIN shop_products USING (product_id)""")

MONTHLY_REVENUE_BRIDGE_SQL = _with(f"""
, bought AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, sum(coalesce({_NET}, 0)) AS spend
  FROM items JOIN orders USING (order_id) WHERE order_date IS NOT NULL GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM bought
), grid AS (
  SELECT c.customer_id, m.month, b.spend, lag(b.spend) OVER w AS before,
         count(b.spend) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS earlier
  FROM (SELECT DISTINCT customer_id FROM bought) c CROSS JOIN months m
  LEFT JOIN bought b ON b.month = m.month AND b.customer_id IS NOT DISTINCT FROM c.customer_id
  WINDOW w AS (PARTITION BY c.customer_id ORDER BY m.month)
), moves AS (
  SELECT month, customer_id, coalesce(spend, 0) - coalesce(before, 0) AS change,
         CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN spend IS NULL AND before IS NULL THEN NULL
              WHEN spend IS NULL THEN 'lost' WHEN NOT earlier THEN 'new'
              WHEN before IS NULL THEN 'reactivated' WHEN spend < before THEN 'less'
              ELSE 'same_or_more' END AS movement
  FROM grid
)
SELECT strftime(month, '%Y-%m') AS month, k.movement, count(v.customer_id) AS customers,
       CAST(coalesce(sum(change), 0) AS DECIMAL(38,6)) AS revenue_change
FROM months CROSS JOIN (SELECT unnest(['new', 'reactivated', 'lost', 'less', 'same_or_more',
                                       'no_customer']) AS movement) k
LEFT JOIN moves v USING (month, movement) GROUP BY ALL""")

STREAM_OVERDUE_ORDERS_SQL = f"""
WITH {_EVENTS}, known AS (
  SELECT * FROM events WHERE order_id IN (SELECT order_id FROM shop_orders)
), waits AS (
  SELECT p.order_id, p.placed_at, (SELECT min(changed_at) FROM known k WHERE k.order_id = p.order_id
         AND k.status <> 'PLACED' AND k.changed_at > p.placed_at) AS moved_at
  FROM (SELECT order_id, min(changed_at) AS placed_at FROM known WHERE status = 'PLACED' GROUP BY 1) p
)
SELECT *, epoch_us(coalesce(moved_at, (SELECT max(changed_at) FROM order_status_log)) - placed_at)
          / 3600000000.0 AS waited_hours
FROM waits WHERE waited_hours > 168"""


def _profile(table: str, column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({column}, '{_WS}*'))" if text else "0"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, {blank} AS blank_count,
       count(DISTINCT {column}) AS distinct_count, CAST(min({column}) AS VARCHAR) AS min_value,
       CAST(max({column}) AS VARCHAR) AS max_value,
       (SELECT CAST({column} AS VARCHAR) FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS most_common,
       coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL
                 GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS most_common_count
FROM {table}"""


RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(table, field.name, field.dataType.simpleString() == "string")
    for table in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
    for field in RAW_TABLES[table])
