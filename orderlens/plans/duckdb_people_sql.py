"""Analyses of sellers, products, reviews and persons over time in plain SQL (DuckDB dialect) over the raw tables.

As in ``duckdb_sql``, each statement is the direct textbook form that the Spark code is compared with.
"""

from __future__ import annotations

from orderlens.plans.duckdb_sql import M, cents, floor_days, parse_ts, pct, rnd, with_clean

LINES = "lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM raw_order_items)"
# A person's delivered clean orders
OWN = "own AS (SELECT d.*, c.customer_unique_id FROM delivered d JOIN customers_clean c USING (customer_id))"


def place(c: str) -> str:
    return f"strip_accents(lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))))"


SELLER_SCORECARD_SQL = with_clean(f""", {LINES},
o AS (SELECT c.*, cc.state, CASE WHEN cc.customer_id IS NULL THEN 'none' ELSE 'state ' || cc.state END AS region
      FROM clean c LEFT JOIN customers_clean cc USING (customer_id)),
late AS (SELECT region, AVG(is_late_delivery) AS share FROM o WHERE order_status = 'delivered' GROUP BY region),
per_order AS (SELECT seller_id, order_id, SUM(CAST(price AS {M})) AS sales FROM lines GROUP BY ALL),
s AS (
  SELECT p.seller_id, COUNT(*) AS orders, SUM(sales) AS sales,
         COUNT(*) FILTER (order_status IN ('canceled', 'unavailable')) AS cancelled,
         COUNT(*) FILTER (order_status = 'delivered') AS delivered, SUM(share) FILTER (order_status = 'delivered') AS expected,
         COUNT(*) FILTER (order_status = 'delivered' AND is_late_delivery = 1) AS late,
         AVG(review_score) FILTER (review_score <> -1) AS review
  FROM per_order p JOIN o USING (order_id) LEFT JOIN late USING (region) GROUP BY p.seller_id)
SELECT r.seller_id, COALESCE(orders, 0) AS orders, CAST(COALESCE(sales, 0) AS {M}) AS sales,
       {pct('cancelled', 'orders')} AS cancelled_pct, {pct('late', 'delivered')} AS late_pct,
       {pct('expected', 'delivered')} AS expected_late_pct,
       CASE WHEN review IS NOT NULL THEN {rnd('review', 2)} END AS avg_review,
       RANK() OVER (ORDER BY COALESCE(sales, 0) DESC) AS sales_rank
FROM raw_sellers r LEFT JOIN s USING (seller_id)""")

DELIVERY_PROMISES_SQL = with_clean("""
SELECT COALESCE(s.seller_state, 'unknown') AS seller_state, COALESCE(c.state, 'unknown') AS buyer_state, COUNT(*) AS orders,
       100.0 * SUM(is_late_delivery) / COUNT(*) AS late_pct,
       AVG(date_diff('day', CAST(order_purchase_ts AS DATE), CAST(estimated_delivery AS DATE))) AS promised_days,
       CAST(quantile_disc(date_diff('day', CAST(order_purchase_ts AS DATE), CAST(order_delivered_ts AS DATE)), 0.95) AS INT)
         AS needed_days
FROM delivered d LEFT JOIN raw_sellers s USING (seller_id) LEFT JOIN customers_clean c USING (customer_id)
WHERE order_delivered_ts IS NOT NULL GROUP BY 1, 2""")

SIMILAR_PRODUCTS_SQL = with_clean(f""", {OWN},
b AS (SELECT DISTINCT product_id, customer_unique_id FROM raw_order_items JOIN (SELECT order_id, customer_unique_id FROM own) USING (order_id)),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id, y.product_id AS other, COUNT(*) AS shared FROM b x JOIN b y USING (customer_unique_id)
          WHERE x.product_id <> y.product_id GROUP BY ALL),
ranked AS (
  SELECT p.product_id, other, shared, shared / (a.n + c.n - shared) AS similarity,
         row_number() OVER (PARTITION BY p.product_id ORDER BY shared / (a.n + c.n - shared) DESC, other) AS place
  FROM pairs p JOIN n a ON a.product_id = p.product_id JOIN n c ON c.product_id = other)
SELECT product_id, place, other AS similar_product_id, shared AS shared_buyers, similarity FROM ranked WHERE place <= 5""")

COMPLAINT_WORDS_SQL = f"""
WITH r AS (
  SELECT review_id, order_id, any_value(review_score) AS score,
         any_value(list_distinct(regexp_extract_all(lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '\\p{{L}}+')))
           AS words
  FROM raw_reviews GROUP BY ALL HAVING score <> 3 AND len(words) > 0),
t AS (SELECT COUNT(*) FILTER (score < 3) AS bad, COUNT(*) FILTER (score > 3) AS good FROM r),
w AS (SELECT word, COUNT(*) FILTER (score < 3) AS b, COUNT(*) FILTER (score > 3) AS g
      FROM (SELECT score, unnest(words) AS word FROM r) GROUP BY word)
SELECT word, b AS bad_reviews, g AS good_reviews,
       {rnd('ln((b + 0.5) / (bad - b + 0.5)) - ln((g + 0.5) / (good - g + 0.5))', 4)} AS log_odds FROM w, t"""

REVENUE_CHANGE_DRIVERS_SQL = with_clean(f""",
s AS (SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS m, COALESCE(category_english, 'unknown') AS category,
             COUNT(*) AS n, SUM(revenue) AS r FROM delivered LEFT JOIN products_clean USING (product_id) GROUP BY ALL),
months AS (SELECT m, SUM(n) AS n1, LAG(m) OVER (ORDER BY m) AS m0, LAG(SUM(n)) OVER (ORDER BY m) AS n0 FROM s GROUP BY m),
grid AS (SELECT m, m0, n1::DOUBLE AS all1, n0::DOUBLE AS all0, category FROM months, (SELECT DISTINCT category FROM s) WHERE m0 IS NOT NULL),
v AS (SELECT g.*, COALESCE(a.n, 0)::DOUBLE AS n1, COALESCE(a.r, 0)::DOUBLE AS r1, COALESCE(b.n, 0)::DOUBLE AS n0, COALESCE(b.r, 0)::DOUBLE AS r0
      FROM grid g LEFT JOIN s a ON a.m = g.m AND a.category = g.category LEFT JOIN s b ON b.m = g.m0 AND b.category = g.category
      WHERE a.n IS NOT NULL OR b.n IS NOT NULL),
e AS (
  SELECT *, {rnd('(all1 - all0) * c0 / all0', 0)} / 100 AS volume,
         {rnd('CASE WHEN n0 = 0 THEN c1 ELSE (n1 * all0 - all1 * n0) * c0 / (all0 * n0) END', 0)} / 100 AS mix,
         {rnd('CASE WHEN n0 = 0 OR n1 = 0 THEN 0 ELSE (c1 * n0 - n1 * c0) / n0 END', 0)} / 100 AS value
  FROM (SELECT *, round(r0 * 100) AS c0, round(r1 * 100) AS c1 FROM v))
SELECT m AS order_month, category, CAST(r1 - r0 AS {M}) AS revenue_change, CAST(volume AS {M}) AS volume_effect,
       CAST(mix AS {M}) AS mix_effect, CAST(value AS {M}) AS value_effect FROM e""")

SEGMENT_HISTORY_SQL = with_clean(f""", {OWN},
dates AS (SELECT d::TIMESTAMP AS d FROM range(DATE '2016-10-01', DATE '2018-10-02', INTERVAL 1 MONTH) t(d)
          UNION ALL SELECT TIMESTAMP '2018-10-17'),
p AS (SELECT d, customer_unique_id AS id, COUNT(*) AS n, SUM(revenue) AS r, {floor_days('d', 'MAX(order_purchase_ts)')} AS age
      FROM dates JOIN own ON order_purchase_ts < d GROUP BY d, customer_unique_id),
e AS (SELECT d, COUNT(*) AS persons, quantile_cont({cents('r')}::DOUBLE, [0.25, 0.5, 0.75]) AS me,
             quantile_cont(age::DOUBLE, [0.25, 0.5, 0.75]) AS ae FROM p GROUP BY d),
s AS (
  SELECT p.*, 4 - ((age > ae[1])::INT + (age > ae[2])::INT + (age > ae[3])::INT) AS rs,
         1 + (({cents('r')} > me[1])::INT + ({cents('r')} > me[2])::INT + ({cents('r')} > me[3])::INT) AS ms,
         CASE WHEN persons = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0::DOUBLE * (row_number() OVER (PARTITION BY d ORDER BY n, id) - 1)
              / (persons - 1)) AS INT)) END AS fs
  FROM p JOIN e USING (d)),
named AS (
  SELECT *, CASE WHEN rs >= 4 AND fs >= 4 THEN 'champions' WHEN rs >= 3 AND fs >= 3 THEN 'loyal' WHEN rs >= 3 THEN 'potential_loyal'
                 WHEN fs >= 3 THEN 'at_risk' WHEN rs = 1 AND fs = 1 THEN 'lost' ELSE 'need_attention' END AS segment FROM s)
SELECT CAST(d AS DATE) AS as_of, id AS customer_unique_id, n AS total_orders, CAST(r AS {M}) AS total_revenue, age AS recency_days,
       rs::VARCHAR || fs::VARCHAR || ms::VARCHAR AS rfm_score, segment AS rfm_segment,
       LAG(segment) OVER (PARTITION BY id ORDER BY d) AS previous_segment FROM named""")

REPURCHASE_TIMING_SQL = with_clean(f""", {OWN},
t AS (SELECT customer_unique_id, is_late_delivery, row_number() OVER w AS nth, order_purchase_ts AS first,
             LEAD(order_purchase_ts) OVER w AS second
      FROM own WHERE order_purchase_ts < TIMESTAMP '2018-10-17' WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id)),
p AS (SELECT CASE WHEN is_late_delivery = 1 THEN 'late' ELSE 'on_time' END AS g,
             {floor_days("COALESCE(second, TIMESTAMP '2018-10-17')", 'first')} AS day, second IS NOT NULL AS back FROM t WHERE nth = 1),
r AS (SELECT d.g, d.day, COUNT(*) AS at_risk, COUNT(*) FILTER (p.day = d.day AND back) AS returned
      FROM (SELECT DISTINCT g, day FROM p WHERE back) d JOIN p ON p.g = d.g AND p.day >= d.day GROUP BY ALL)
SELECT g AS first_delivery, day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY g ORDER BY day) AS still_away FROM r""")

DISCOUNT_EFFECT_SQL = with_clean(f""", {OWN},
t AS (SELECT *, least(2, row_number() OVER w - 1) AS earlier,
             COALESCE(LEAD(order_purchase_ts) OVER w < order_purchase_ts + INTERVAL 90 DAY, false) AS followed
      FROM own WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id)),
g AS (SELECT earlier, COUNT(*) FILTER (has_discount = 1) AS n, COUNT(*) FILTER (has_discount = 0) AS m,
             AVG(followed::INT) FILTER (has_discount = 1) AS p, AVG(followed::INT) FILTER (has_discount = 0) AS q
      FROM t WHERE order_purchase_ts < TIMESTAMP '2018-07-19' GROUP BY earlier)
SELECT CAST(earlier AS INT) AS earlier_orders, n AS discounted, m AS full_price, round(100 * p, 6) AS discounted_pct,
       round(100 * q, 6) AS full_price_pct, round(100 * (p - q), 6) AS effect,
       CASE WHEN n > 0 AND m > 0 THEN round(196 * sqrt(p * (1 - p) / n + q * (1 - q) / m), 6) END AS margin FROM g""")

ADDRESS_HISTORY_SQL = f"""
WITH used AS (SELECT customer_id, MIN({parse_ts('order_purchase_timestamp')}) AS told FROM raw_orders GROUP BY customer_id),
a AS (SELECT DISTINCT ON (customer_id) customer_unique_id AS id, customer_id, {place('customer_city')} AS city, customer_state AS state, told
      FROM raw_customers JOIN used USING (customer_id)
      WHERE told IS NOT NULL AND customer_city IS NOT NULL AND customer_state IS NOT NULL),
m AS (SELECT *, LAG(city || '|' || state) OVER (PARTITION BY id ORDER BY told, customer_id) AS before FROM a),
v AS (SELECT * FROM m WHERE before IS NULL OR before <> city || '|' || state)
SELECT id AS customer_unique_id, CAST(row_number() OVER w AS INT) AS version, city, state, CAST(told AS TIMESTAMP) AS valid_from,
       CAST(LEAD(told) OVER w AS TIMESTAMP) AS valid_to FROM v WINDOW w AS (PARTITION BY id ORDER BY told, customer_id)"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {LINES},
b AS (SELECT order_id, SUM(CAST(price AS {M}) + CAST(freight_value AS {M})) AS billed FROM lines GROUP BY order_id),
p AS (SELECT order_id, SUM(CAST(payment_value AS {M})) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM raw_payments) GROUP BY order_id),
o AS (SELECT DISTINCT order_id, 1 AS known FROM raw_orders)
SELECT order_id, billed, paid, COALESCE(paid, 0) - COALESCE(billed, 0) AS difference,
       CASE WHEN known IS NULL THEN 'unknown_order' WHEN billed IS NULL AND paid IS NULL THEN 'empty' WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'unpaid' WHEN paid = billed THEN 'settled' WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM o FULL JOIN b USING (order_id) FULL JOIN p USING (order_id)"""


def _bad_time(reason: str, column: str) -> str:
    return (f"SELECT 'raw_orders' AS table_name, order_id AS row_key, '{reason}' AS reason FROM raw_orders "
            f"WHERE {column} IS NOT NULL AND {parse_ts(column)} IS NULL")


def _unknown(reason: str, table: str, key: str, column: str, other: str, named: str | None = None) -> str:
    return (f"SELECT '{table}', {key}, '{reason}' FROM {table} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{named or column} = t.{column})")


RAW_QUARANTINE_SQL = "SELECT *, COUNT(*) AS row_count FROM (" + " UNION ALL ".join([
    _bad_time("bad_purchase", "order_purchase_timestamp"),
    _bad_time("bad_approval", "order_approved_at"),
    _bad_time("bad_delivery", "order_delivered_customer_date"),
    _bad_time("bad_estimate", "order_estimated_delivery_date"),
    _unknown("no_account", "raw_orders", "order_id", "customer_id", "raw_customers"),
    _unknown("no_order", "raw_order_items", "order_id", "order_id", "raw_orders"),
    _unknown("no_product", "raw_order_items", "order_id", "product_id", "raw_products"),
    _unknown("no_seller", "raw_order_items", "order_id", "seller_id", "raw_sellers"),
    _unknown("no_order", "raw_payments", "order_id", "order_id", "raw_orders"),
    _unknown("no_order", "raw_reviews", "review_id", "order_id", "raw_orders"),
    _unknown("no_category", "raw_products", "product_id", "product_category_name", "raw_categories"),
]) + ") GROUP BY ALL"
