"""Reference SQL (DuckDB) of the trend jobs and the search for repeated scans, stated by definition over the raw tables."""

from __future__ import annotations

from basketlens.operators.reference_sql import AS_OF, model_ctes, rounded_ratio
from basketlens.operators.shopper_insights_sql import RESOLVED_FACT, SPEND

REPEATED_RECEIPT_SCANS_SQL = f"""
WITH {model_ctes("stg_receipts")},
papers AS (
  SELECT receipt_id, created_at,
         CASE WHEN store_name <> '' AND receipt_time <> '' AND receipt_date IS NOT NULL AND total_amount IS NOT NULL
              THEN concat_ws('|', upper(store_name), receipt_date, left(receipt_time, 5), round(total_amount * 100)::BIGINT)
              ELSE 'alone ' || receipt_id END AS paper
  FROM stg_receipts
)
SELECT receipt_id, first_value(receipt_id) OVER scans AS original_receipt_id,
       count(*) OVER (PARTITION BY paper) AS scan_count, row_number() OVER scans > 1 AS is_repeat
FROM papers WINDOW scans AS (PARTITION BY paper ORDER BY created_at, receipt_id)
"""

BRAND_GROWTH_DRIVERS_SQL = f"""
WITH {RESOLVED_FACT},
years AS (
  SELECT *, date_key >= {AS_OF} - INTERVAL 12 MONTH AS is_now FROM fact_transactions
  WHERE date_key < {AS_OF} AND date_key >= {AS_OF} - INTERVAL 24 MONTH
),
panel AS (
  SELECT count(DISTINCT user_key) FILTER (WHERE NOT is_now) AS p0, count(DISTINCT user_key) FILTER (WHERE is_now) AS p1 FROM years
),
brands AS (
  SELECT parent_category, brand_name,
         coalesce(sum({SPEND}) FILTER (WHERE NOT is_now), 0) AS s0, coalesce(sum({SPEND}) FILTER (WHERE is_now), 0) AS s1,
         count(DISTINCT user_key) FILTER (WHERE NOT is_now) AS b0, count(DISTINCT user_key) FILTER (WHERE is_now) AS b1,
         count(DISTINCT receipt_id) FILTER (WHERE NOT is_now) AS t0, count(DISTINCT receipt_id) FILTER (WHERE is_now) AS t1
  FROM years WHERE brand_name <> '' GROUP BY ALL
),
factors AS (
  SELECT *, CASE WHEN s0 > 0 AND s1 > 0 THEN CASE WHEN s0 = s1 THEN s1 / 1e6 ELSE (s1 - s0) / 1e6 / ln(s1 / s0) END END AS l
  FROM brands, panel
)
SELECT parent_category, brand_name, {rounded_ratio('s0', '1000000', 2)} AS spend_before,
       {rounded_ratio('s1', '1000000', 2)} AS spend_now, {rounded_ratio('s1 - s0', '1000000', 2)} AS spend_change,
       CASE WHEN l IS NOT NULL THEN round(l * ln(p1 / p0), 2) END AS panel_effect,
       CASE WHEN l IS NOT NULL THEN round(l * ln((b1 / p1) / (b0 / p0)), 2) END AS penetration_effect,
       CASE WHEN l IS NOT NULL THEN round(l * ln((t1 / b1) / (t0 / b0)), 2) END AS frequency_effect,
       CASE WHEN l IS NOT NULL THEN round(l * ln((s1 / t1) / (s0 / t0)), 2) END AS basket_effect
FROM factors
"""

SHARE_CHANGE_SIGNIFICANCE_SQL = f"""
WITH {RESOLVED_FACT},
lines AS (
  SELECT date_trunc('quarter', date_key)::DATE AS q, coalesce(parent_category, '-') AS c, user_key, brand_name, {SPEND} / 1e6 AS s
  FROM fact_transactions WHERE date_key IS NOT NULL
),
totals AS (SELECT q, c, sum(s) AS total FROM lines GROUP BY ALL),
markets AS (
  SELECT a.q, a.c, a.total AS t1, b.total AS t0 FROM totals a JOIN totals b ON b.c = a.c AND b.q = a.q - INTERVAL 12 MONTH
  WHERE a.total > 0 AND b.total > 0
),
both_quarters AS (
  SELECT m.*, user_key, brand_name, CASE WHEN l.q = m.q THEN s ELSE 0 END AS now, CASE WHEN l.q = m.q THEN 0 ELSE s END AS past
  FROM markets m JOIN lines l ON l.c = m.c AND l.q IN (m.q, m.q - INTERVAL 12 MONTH)
),
buyers AS (SELECT q, c, t1, t0, user_key, sum(now) AS x1, sum(past) AS x0 FROM both_quarters GROUP BY ALL),
brands AS (
  SELECT q, c, brand_name, sum(now) / any_value(t1) AS s1, sum(past) / any_value(t0) AS s0
  FROM both_quarters WHERE brand_name <> '' GROUP BY ALL
),
bought AS (SELECT q, c, brand_name, user_key, sum(now) AS y1, sum(past) AS y0 FROM both_quarters GROUP BY ALL),
errors AS (
  SELECT b.q, b.c, b.brand_name, b.s1, b.s0, count(*) AS n,
         sum(((coalesce(y1, 0) - s1 * x1) / t1 - (coalesce(y0, 0) - s0 * x0) / t0) ** 2) AS squares
  FROM brands b JOIN buyers u ON u.q = b.q AND u.c = b.c
  LEFT JOIN bought y ON y.q = b.q AND y.c = b.c AND y.brand_name = b.brand_name AND y.user_key = u.user_key
  GROUP BY ALL
),
rounded AS (
  SELECT q AS quarter_start, nullif(c, '-') AS parent_category, brand_name, round(100 * s1, 4) AS share_pct,
         round(100 * s0, 4) AS previous_share_pct, round(100 * (s1 - s0), 4) AS change_points,
         CASE WHEN n > 1 THEN round(100 * sqrt(n / (n - 1) * squares), 4) END AS standard_error
  FROM errors
)
SELECT *, abs(change_points) > 1.96 * standard_error AS is_significant FROM rounded
"""

GROCERY_PRICE_INDEX_SQL = f"""
WITH {RESOLVED_FACT},
sold AS (
  SELECT coalesce(parent_category, '-') AS c, coalesce('=' || brand_name, '-') AS b, coalesce('=' || normalized_name, '-') AS p,
         date_trunc('month', date_key)::DATE AS m, sum(item_price) AS v, sum(item_price) / sum(quantity) AS price
  FROM fact_transactions
  WHERE item_price > 0 AND quantity > 0 AND date_key < date_trunc('month', {AS_OF})
    AND date_key >= date_trunc('month', {AS_OF}) - INTERVAL 24 MONTH
  GROUP BY ALL
),
matched AS (
  SELECT x.c, x.m AS ma, y.m AS mb, ln(y.price / x.price) AS rise,
         x.v / sum(x.v) OVER pair AS wa, y.v / sum(y.v) OVER pair AS wb
  FROM sold x JOIN sold y ON x.c = y.c AND x.b = y.b AND x.p = y.p
  WINDOW pair AS (PARTITION BY x.c, x.m, y.m)
),
compared AS (SELECT c, ma, mb, exp(sum((wa + wb) / 2 * rise)) AS p FROM matched GROUP BY ALL),
months AS (SELECT c, m, count(*) AS product_count, min(m) OVER (PARTITION BY c) AS f FROM sold GROUP BY c, m),
linked AS (
  SELECT s.c, t.m, 100 * exp(avg(ln(a.p * b.p))) AS price_index
  FROM months s JOIN months t ON t.c = s.c AND t.m = s.m JOIN compared a ON a.c = s.c AND a.ma = s.f
  JOIN compared b ON b.c = s.c AND b.ma = a.mb AND b.mb = t.m GROUP BY ALL
)
SELECT nullif(c, '-') AS parent_category, strftime(m, '%Y-%m') AS year_month, product_count, price_index
FROM months LEFT JOIN linked USING (c, m)
"""

LAUNCH_TRIAL_REPEAT_SQL = f"""
WITH {RESOLVED_FACT},
lines AS (
  SELECT DISTINCT coalesce(granular_category, '-') AS c, brand_name, user_key, date_key AS d FROM fact_transactions WHERE date_key < {AS_OF}
),
launches AS (
  SELECT brand_name, c, min(d) AS launch_date FROM lines WHERE brand_name <> '' GROUP BY ALL HAVING min(d) >= DATE '2025-01-01'
),
periods AS (
  SELECT *, unnest(range(0, ({AS_OF} - launch_date - 1) // 28 + 1))::INTEGER AS period FROM launches
),
buyers AS (
  SELECT p.*, l.user_key, count(DISTINCT d) FILTER (WHERE l.brand_name = p.brand_name) AS days
  FROM periods p JOIN lines l ON l.c = p.c AND d >= launch_date AND d < launch_date + 28 * (period + 1)
  GROUP BY ALL
)
SELECT brand_name, nullif(c, '-') AS granular_category, launch_date, period, count(*) FILTER (WHERE days > 0) AS trial_buyers,
       count(*) FILTER (WHERE days > 1) AS repeat_buyers, count(*) AS category_buyers,
       100.0::DOUBLE * count(*) FILTER (WHERE days > 0) / count(*) AS trial_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE days > 1) / count(*) FILTER (WHERE days > 0) AS repeat_pct
FROM buyers GROUP BY brand_name, c, launch_date, period
"""

DISCLOSURE_SAFE_EXTRACT_SQL = f"""
WITH {RESOLVED_FACT},
lines AS (
  SELECT strftime(date_key, '%Y-%m') AS m, coalesce('=' || parent_category, '-') AS c, coalesce('=' || store_name, '-') AS s,
         brand_name AS b, user_key, {SPEND} AS spend, quantity
  FROM fact_transactions WHERE date_key IS NOT NULL AND brand_name <> ''
),
brands AS (SELECT m, c, s, b, count(DISTINCT user_key) AS n FROM lines GROUP BY ALL),
few AS (
  SELECT m, c, s, count(DISTINCT user_key) FILTER (WHERE n < 5) AS n, arg_min(b, (n, b)) FILTER (WHERE n >= 5) AS next
  FROM lines JOIN brands USING (m, c, s, b) GROUP BY ALL
),
shown AS (
  SELECT l.*, CASE WHEN r.n >= 5 AND NOT (f.n BETWEEN 1 AND 4 AND b = f.next) THEN b END AS name
  FROM lines l JOIN brands r USING (m, c, s, b) JOIN few f USING (m, c, s)
  WHERE f.n NOT BETWEEN 1 AND 4 OR f.next IS NOT NULL
)
SELECT m AS year_month, substr(nullif(c, '-'), 2) AS parent_category, substr(nullif(s, '-'), 2) AS store_name, name AS brand_name,
       count(DISTINCT b) AS brand_count, count(DISTINCT user_key) AS unique_buyers, sum(spend) / 1e6 AS total_spend,
       sum(quantity)::BIGINT AS total_units
FROM shown GROUP BY m, c, s, name
"""
