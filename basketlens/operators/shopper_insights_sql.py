"""Reference SQL (DuckDB) of the shopper-insight, category-matcher and purge jobs, over the raw tables."""

from __future__ import annotations

from basketlens.operators.reference_sql import micro_units, model_ctes, resolved_ctes, rounded_ratio

FACT = model_ctes("fact_transactions")
RESOLVED_FACT = resolved_ctes("fact_transactions")
SPEND = f"coalesce({micro_units('item_price')}, 0)"

BASKET_AFFINITY_SQL = f"""
WITH {FACT},
items AS (SELECT DISTINCT receipt_id, granular_category AS c FROM fact_transactions),
sizes AS (SELECT c, count(*) AS n FROM items WHERE c IS NOT NULL GROUP BY c),
pairs AS (
  SELECT a.c AS category_a, b.c AS category_b, count(*) AS baskets_both
  FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.c < b.c GROUP BY ALL
)
SELECT category_a, category_b, a.n AS baskets_a, b.n AS baskets_b, baskets_both,
       baskets_both / a.n AS confidence_a_to_b, baskets_both / b.n AS confidence_b_to_a,
       baskets_both * (SELECT count(DISTINCT receipt_id) FROM items)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sizes a ON a.c = category_a JOIN sizes b ON b.c = category_b
"""

BRAND_SWITCHING_SQL = f"""
WITH {RESOLVED_FACT},
spend AS (
  SELECT user_key, granular_category, date_trunc('quarter', date_key)::DATE AS q, brand_name, sum({SPEND}) AS s
  FROM fact_transactions WHERE date_key IS NOT NULL AND brand_name <> '' GROUP BY ALL
),
main AS (
  SELECT * FROM spend
  QUALIFY row_number() OVER (PARTITION BY user_key, granular_category, q ORDER BY s DESC, brand_name) = 1
),
flows AS (
  SELECT a.q AS quarter_start, a.granular_category, a.brand_name AS from_brand, b.brand_name AS to_brand,
         count(*) AS buyers
  FROM main a JOIN main b ON a.user_key = b.user_key AND b.q = a.q + INTERVAL 3 MONTH
   AND a.granular_category IS NOT DISTINCT FROM b.granular_category
  GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * buyers
  / sum(buyers) OVER (PARTITION BY quarter_start, granular_category, from_brand) AS flow_pct
FROM flows
"""

LATE_DATA_RESTATEMENT_SQL = f"""
WITH {FACT},
lines AS (
  SELECT strftime(date_key, '%Y-%m') AS year_month, parent_category, user_key, {SPEND} AS s,
         created_at >= TIMESTAMP '2026-04-01' AS late
  FROM fact_transactions WHERE date_key < DATE '2026-04-01'
),
cells AS (
  SELECT year_month, parent_category, count(*) FILTER (NOT late) AS known_lines,
         count(*) FILTER (late) AS late_lines,
         coalesce(sum(s) FILTER (NOT late), 0) AS known, coalesce(sum(s) FILTER (late), 0) AS added,
         count(DISTINCT user_key) FILTER (NOT late) AS known_buyers, count(DISTINCT user_key) AS current_buyers
  FROM lines GROUP BY ALL
)
SELECT year_month, parent_category, known_lines, late_lines,
       {rounded_ratio('known', '1000000', 2)} AS known_spend, {rounded_ratio('added', '1000000', 2)} AS late_spend,
       {rounded_ratio('added', 'known + added', 2, 100)} AS late_spend_pct, known_buyers, current_buyers
FROM cells
"""

OWNER_MARKET_SHARE_SQL = f"""
WITH {resolved_ctes("enriched_transactions")},
owners AS (
  SELECT year_month, parent_category,
         CASE WHEN is_private_label THEN 'retailer' ELSE 'manufacturer' END AS owner_type,
         coalesce(CASE WHEN is_private_label THEN brand_retailer_owner ELSE manufacturer END, '') AS owner_name,
         count(DISTINCT brand_name) AS brand_count, count(DISTINCT user_key) AS unique_buyers, sum({SPEND}) AS s
  FROM enriched_transactions WHERE brand_name <> '' GROUP BY ALL
),
panel AS (
  SELECT year_month, count(DISTINCT user_key) AS n FROM enriched_transactions
  WHERE year_month IS NOT NULL GROUP BY ALL
),
markets AS (SELECT year_month, parent_category, sum({SPEND}) AS total FROM enriched_transactions GROUP BY ALL)
SELECT o.year_month, o.parent_category, owner_type, owner_name, brand_count, unique_buyers,
       {rounded_ratio('s', '1000000', 2)} AS total_spend,
       {rounded_ratio('unique_buyers', 'n', 2, 100)} AS penetration_pct,
       {rounded_ratio('s', 'total', 2, 100)} AS spend_share_pct
FROM owners o LEFT JOIN panel p ON p.year_month = o.year_month
LEFT JOIN markets m ON m.year_month = o.year_month AND m.parent_category IS NOT DISTINCT FROM o.parent_category
"""

PANEL_RETENTION_SQL = f"""
WITH {FACT},
active AS (
  SELECT DISTINCT user_key, date_trunc('month', date_key)::DATE AS m
  FROM fact_transactions WHERE date_key < DATE '2026-07-01'
),
firsts AS (SELECT user_key, min(m) AS cohort FROM active GROUP BY ALL),
cohorts AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY ALL),
grid AS (
  SELECT cohort, n, unnest(range(0, datediff('month', cohort, DATE '2026-06-01') + 1)) AS k FROM cohorts
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, k::INTEGER AS months_since, n AS cohort_size,
       count(a.user_key) AS active_panelists, 100.0::DOUBLE * count(a.user_key) / n AS retention_pct
FROM grid g LEFT JOIN (SELECT * FROM firsts JOIN active USING (user_key)) a
  ON a.cohort = g.cohort AND datediff('month', a.cohort, a.m) = g.k
GROUP BY g.cohort, k, n
"""

STORE_PRICE_COMPARISON_SQL = f"""
WITH {RESOLVED_FACT},
prices AS (
  SELECT strftime(date_key, '%Y-%m') AS year_month, brand_name, normalized_name, upper(store_name) AS store_name,
         median(unit_price) AS median_unit_price, count(*) AS observation_count
  FROM fact_transactions
  WHERE unit_price > 0 AND date_key IS NOT NULL AND brand_name <> '' AND normalized_name <> '' AND store_name <> ''
  GROUP BY ALL
),
compared AS (
  SELECT *, count(*) OVER product AS store_count, min(median_unit_price) OVER product AS cheapest_unit_price
  FROM prices WINDOW product AS (PARTITION BY year_month, brand_name, normalized_name)
)
SELECT *, median_unit_price / cheapest_unit_price AS price_index FROM compared WHERE store_count >= 2
"""

CATEGORY_MASTER_RUN_SQL = f"""
WITH {model_ctes("confirm_product_categories")}
SELECT normalized_name, granular_category, confirmed_by FROM product_categories
UNION ALL
SELECT normalized_name, granular_category, 'auto' FROM confirm_product_categories
WHERE status = 'auto' AND granular_category IN (SELECT granular_category FROM category_tree)
  AND normalized_name NOT IN (SELECT normalized_name FROM product_categories)
"""

CATEGORY_REACH_SQL = f"""
WITH {model_ctes('enriched_transactions')},
bought AS (
  SELECT DISTINCT parent_category, user_key, year_month,
         CAST(year_month[:4] AS INTEGER) * 12 + CAST(year_month[6:] AS INTEGER) AS month
  FROM enriched_transactions WHERE year_month IS NOT NULL AND parent_category IS NOT NULL
), months AS (SELECT DISTINCT parent_category, year_month, month FROM bought)
SELECT m.year_month, m.parent_category,
       count(DISTINCT b.user_key) FILTER (b.month = m.month) AS buyers_1m,
       count(DISTINCT b.user_key) FILTER (b.month > m.month - 3) AS buyers_3m,
       count(DISTINCT b.user_key) AS buyers_12m
FROM months m JOIN bought b
  ON b.parent_category = m.parent_category AND b.month > m.month - 12 AND b.month <= m.month
GROUP BY ALL
"""

DELETED_ACCOUNT_PURGE_SQL = """
WITH gone AS (SELECT id FROM receipts WHERE user_id NOT IN (SELECT id FROM app_users)),
verdicts AS (
  SELECT 'receipts' AS table_name, id IN (SELECT id FROM gone) AS removed FROM receipts
  UNION ALL
  SELECT 'receipt_lines', user_id NOT IN (SELECT id FROM app_users) OR receipt_id IN (SELECT id FROM gone)
  FROM receipt_lines
  UNION ALL
  SELECT 'user_profiles', user_id NOT IN (SELECT firebase_uid FROM app_users) FROM user_profiles
)
SELECT table_name, count(*) FILTER (NOT removed) AS rows_kept, count(*) FILTER (removed) AS rows_removed
FROM verdicts GROUP BY table_name
"""

REFERENCE_PRICE_HISTORY_SQL = f"""
WITH {FACT},
priced AS (SELECT * FROM fact_transactions WHERE brand_name <> '' AND unit_price > 0 AND date_key IS NOT NULL),
dates AS (
  SELECT unnest(generate_series(date_trunc('month', min(date_key)), date_trunc('month', max(date_key)) + INTERVAL 1 MONTH,
                                INTERVAL 1 MONTH))::DATE AS as_of
  FROM priced
)
SELECT as_of, brand_name, store_name, granular_category, median(unit_price) AS median_unit_price,
       avg(unit_price) AS avg_unit_price, stddev_samp(unit_price) AS stddev_unit_price,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price, count(*) AS observation_count,
       median(price_per_unit_measure) AS median_price_per_unit_measure,
       avg(price_per_unit_measure) AS avg_price_per_unit_measure
FROM priced JOIN dates ON date_key < as_of AND date_key >= as_of - INTERVAL 90 DAY
GROUP BY ALL HAVING count(*) >= 3
"""
