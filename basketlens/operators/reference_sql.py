"""Reference SQL of the warehouse models, written independently for DuckDB.

Each model is stated once as plain SQL over the raw tables (registered as
views under their own names) and over the models before it. The tests run a
model's SQL next to its DataFrame operator and compare the rows. Money is
summed as integer micro-units and every rounded ratio uses integer half-up
division, so both sides round from exact values.
"""

from __future__ import annotations

AS_OF = "DATE '2026-07-01'"


def rounded_ratio(n: str, d: str, places: int, scale: int = 1) -> str:
    """``scale * n / d`` rounded half away from zero; n and d are integers."""
    k = scale * 10 ** places
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN sign({nn}) * sign({dd}) * "
        f"((2 * {k} * abs({nn}) + abs({dd})) // (2 * abs({dd}))) / {10 ** places} END)"
    )


def micro_units(col: str) -> str:
    """A money or score column as integer micro-units."""
    return f"CAST(round({col} * 1000000) AS BIGINT)"


def _tag(key: str) -> str:
    return f"coalesce(list_filter(tags, lambda t: t.key = '{key}')[-1].value, '')"


EXCLUDED_PARENTS = "('Promos & Discounts', 'Deposits (Statiegeld/Vidange)')"
EXCLUDED_GRANULAR = (
    "('Discount', 'Coupon', 'Loyalty Discount', 'Promotional Offer', 'Multi-Buy Deal', "
    "'Bottle Deposit', 'Can Deposit', 'Crate Deposit', 'Deposit Refund')"
)

MODELS: dict[str, str] = {}
DEPENDS: dict[str, tuple[str, ...]] = {}


def _model(name: str, sql: str, *depends: str) -> None:
    MODELS[name] = sql
    DEPENDS[name] = depends


_model("stg_transactions", f"""
SELECT * FROM (
  SELECT l.id AS transaction_id, l.user_id, l.receipt_id, trim(l.store_name) AS store_name,
         trim(l.item_name) AS item_name, l.item_price, coalesce(l.quantity, 1) AS quantity,
         l.unit_price, trim(l.normalized_name) AS normalized_name,
         trim(l.normalized_brand) AS normalized_brand,
         coalesce(l.is_premium, false) AS is_premium, coalesce(l.is_discount, false) AS is_discount,
         coalesce(l.is_deposit, false) AS is_deposit,
         CASE WHEN l.category = 'ALCOHOL'
                THEN 'Alcohol (Beer, Cider, Wine, Whisky, Vodka, Gin, Cava, Champagne)'
              WHEN l.category = 'MEAT_FISH' THEN 'Meat & Poultry (Raw)'
              ELSE trim(l.category) END AS parent_category,
         trim(l.granular_category) AS granular_category, l.health_score,
         trim(l.unit_of_measure) AS unit_of_measure, l.weight_or_volume,
         l.price_per_unit_measure, l.date AS transaction_date, l.created_at
  FROM receipt_lines l
  WHERE l.receipt_id IN (SELECT id FROM receipts WHERE upper(status) = 'COMPLETED')
) s
WHERE NOT is_deposit
  AND parent_category NOT IN {EXCLUDED_PARENTS}
  AND granular_category NOT IN {EXCLUDED_GRANULAR}
""")

_model("stg_receipts", """
SELECT id AS receipt_id, user_id, trim(store_name) AS store_name, receipt_date,
       trim(receipt_time) AS receipt_time, total_amount, trim(payment_method) AS payment_method,
       coalesce(total_savings, 0.0) AS total_savings, trim(store_branch) AS store_branch,
       upper(status) AS status, trim(source) AS source, created_at
FROM receipts WHERE upper(status) = 'COMPLETED'
""")

_model("stg_users", """
SELECT u.id AS user_id, u.firebase_uid, u.email, upper(trim(p.gender)) AS gender,
       u.created_at AS user_created_at, p.created_at AS profile_created_at
FROM app_users u LEFT JOIN user_profiles p ON p.user_id = u.firebase_uid
""")

_model("store_map_ingest", f"""
WITH e AS (
  SELECT DISTINCT element_type, element_id, lat, lon, center, tags FROM map_elements
  WHERE element_type IN ('node', 'way')
), p AS (
  SELECT *, CASE WHEN element_type = 'node' THEN lat ELSE center.lat END AS latitude,
            CASE WHEN element_type = 'node' THEN lon ELSE center.lon END AS longitude
  FROM e
)
SELECT element_id AS osm_id, element_type AS osm_type, {_tag('name')} AS store_name,
       {_tag('branch')} AS branch, {_tag('brand')} AS brand, latitude, longitude,
       {_tag('addr:street')} AS street, {_tag('addr:housenumber')} AS housenumber,
       {_tag('addr:postcode')} AS postcode, {_tag('addr:city')} AS city,
       {_tag('addr:province')} AS province, {_tag('phone')} AS phone,
       {_tag('opening_hours')} AS opening_hours
FROM p
WHERE (contains({_tag('shop')}, 'supermarket') OR contains({_tag('shop')}, 'convenience'))
  AND {_tag('name')} IN (SELECT store_name FROM store_chains)
  AND latitude BETWEEN 49.5 AND 51.5 AND longitude BETWEEN 2.5 AND 6.4
""")

_model("stg_stores_osm", """
SELECT osm_id, osm_type, trim(store_name) AS store_name, trim(branch) AS branch,
       trim(brand) AS brand, latitude, longitude, trim(street) AS street,
       trim(housenumber) AS housenumber, trim(postcode) AS postcode, trim(city) AS city,
       trim(province) AS province, trim(opening_hours) AS opening_hours
FROM store_map_ingest
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND store_name IS NOT NULL
""", "store_map_ingest")

_model("catalogue_ingest", r"""
WITH p AS (SELECT unnest(products) AS p FROM product_pages)
SELECT p.code AS barcode, p.product_name, p.brands AS brands_raw,
       CASE WHEN p.brands IS NULL OR p.brands = '' THEN ''
            ELSE coalesce(regexp_replace(split_part(p.brands, ',', 1), '^\s+|\s+$', '', 'g'), '') END
         AS primary_brand,
       coalesce(replace(p.categories_tags[1], 'en:', ''), '') AS off_category,
       p.stores, p.quantity, p.nutriscore_grade AS nutriscore, p.nova_group,
       p.ecoscore_grade AS ecoscore
FROM p WHERE list_contains(p.countries_tags, 'en:belgium')
""")

_model("stg_brands_off", """
WITH r AS (
  SELECT trim(primary_brand) AS brand_name, nutriscore, nova_group, off_category
  FROM catalogue_ingest WHERE trim(primary_brand) <> ''
), n AS (
  SELECT brand_name, nutriscore AS v, count(*) AS c FROM r WHERE nutriscore IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT brand_name, nova_group AS v, count(*) AS c FROM r WHERE nova_group IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT brand_name, off_category AS v, count(*) AS c FROM r WHERE off_category IS NOT NULL GROUP BY 1, 2
)
SELECT b.brand_name, b.product_count,
       (SELECT first(v ORDER BY c DESC, v) FROM n WHERE n.brand_name = b.brand_name) AS typical_nutriscore,
       (SELECT first(v ORDER BY c DESC, v) FROM g WHERE g.brand_name = b.brand_name) AS typical_nova_group,
       (SELECT first(v ORDER BY c DESC, v) FROM k WHERE k.brand_name = b.brand_name) AS typical_category
FROM (SELECT brand_name, count(*) AS product_count FROM r GROUP BY 1) b
""", "catalogue_ingest")

_model("dim_time", """
WITH d AS (
  SELECT CAST(x AS DATE) AS date_key
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(x)
)
SELECT d.date_key, isodow(d.date_key) AS day_of_week, dayname(d.date_key) AS day_of_week_name,
       dayofmonth(d.date_key) AS day_of_month, dayofyear(d.date_key) AS day_of_year,
       week(d.date_key) AS week_of_year, week(d.date_key) AS iso_week_of_year,
       month(d.date_key) AS month_number, monthname(d.date_key) AS month_name,
       quarter(d.date_key) AS quarter_number, year(d.date_key) AS year,
       CAST(date_trunc('week', d.date_key) AS DATE) AS week_start,
       CAST(date_trunc('month', d.date_key) AS DATE) AS month_start,
       last_day(d.date_key) AS month_end,
       CAST(date_trunc('quarter', d.date_key) AS DATE) AS quarter_start,
       strftime(d.date_key, '%Y-%m') AS year_month,
       isodow(d.date_key) IN (6, 7) AS is_weekend,
       h.holiday_date IS NOT NULL AS is_belgian_holiday,
       h.holiday_name, h.holiday_name_nl, h.holiday_name_fr
FROM d LEFT JOIN holidays h ON h.holiday_date = d.date_key
""")

_model("dim_category", f"""
SELECT granular_category, parent_category, group_name FROM category_tree
WHERE parent_category NOT IN {EXCLUDED_PARENTS} AND granular_category NOT IN {EXCLUDED_GRANULAR}
""")

_model("dim_store", """
WITH g AS (
  SELECT store_name, count(*) AS location_count, avg(latitude) AS avg_latitude,
         avg(longitude) AS avg_longitude
  FROM stg_stores_osm GROUP BY 1
), cities AS (
  SELECT store_name, city AS v, count(*) AS c FROM stg_stores_osm WHERE city IS NOT NULL GROUP BY 1, 2
), provinces AS (
  SELECT store_name, province AS v, count(*) AS c FROM stg_stores_osm WHERE province IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT g.*, row_number() OVER (PARTITION BY upper(store_name)
                                 ORDER BY location_count DESC, store_name) AS rn
  FROM g
)
SELECT c.store_name, c.retailer_group, c.store_type, c.is_discounter, r.location_count,
       (SELECT first(v ORDER BY cities.c DESC, v) FROM cities WHERE cities.store_name = r.store_name) AS typical_city,
       (SELECT first(v ORDER BY provinces.c DESC, v) FROM provinces WHERE provinces.store_name = r.store_name) AS typical_province,
       r.avg_latitude, r.avg_longitude
FROM store_chains c LEFT JOIN ranked r ON upper(r.store_name) = upper(c.store_name) AND r.rn = 1
""", "stg_stores_osm")

_model("brand_lookup", """
SELECT master_brand AS brand_name, is_private_label, retailer_owner, manufacturer FROM (
  SELECT *, row_number() OVER (PARTITION BY master_brand
                               ORDER BY manufacturer ASC NULLS FIRST, retailer_owner ASC NULLS FIRST) AS rn
  FROM brand_master
) WHERE rn = 1
""")

_model("dim_brand", """
WITH names AS (
  SELECT brand_name FROM brand_lookup
  UNION
  SELECT normalized_brand FROM stg_transactions
  WHERE normalized_brand IS NOT NULL AND normalized_brand <> ''
), off AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(brand_name)
                                 ORDER BY product_count DESC, brand_name) AS rn
    FROM stg_brands_off
  ) WHERE rn = 1
)
SELECT n.brand_name, coalesce(l.is_private_label, false) AS is_private_label,
       coalesce(l.retailer_owner, '') AS retailer_owner, coalesce(l.manufacturer, '') AS manufacturer,
       o.product_count AS off_product_count, o.typical_nutriscore, o.typical_nova_group,
       o.typical_category AS off_category
FROM names n
LEFT JOIN brand_lookup l ON l.brand_name = n.brand_name
LEFT JOIN off o ON lower(o.brand_name) = lower(n.brand_name)
""", "brand_lookup", "stg_transactions", "stg_brands_off")

_model("dim_user", f"""
WITH a AS (
  SELECT user_id, count(DISTINCT receipt_id) AS total_receipts, count(*) AS total_items,
         min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
         count(DISTINCT store_name) AS distinct_stores
  FROM stg_transactions GROUP BY 1
)
SELECT md5(CAST(u.user_id AS VARCHAR)) AS user_key, u.user_id, u.gender, u.user_created_at AS signup_date,
       coalesce(a.total_receipts, 0) AS total_receipts, coalesce(a.total_items, 0) AS total_items,
       a.first_transaction_date, a.last_transaction_date,
       coalesce(a.distinct_stores, 0) AS distinct_stores, CAST(1.0 AS DOUBLE) AS panel_weight,
       coalesce(a.last_transaction_date >= {AS_OF} - INTERVAL 60 DAY, false) AS is_active
FROM stg_users u LEFT JOIN a ON a.user_id = u.user_id
""", "stg_users", "stg_transactions")

_model("fact_transactions", """
SELECT s.transaction_id, s.transaction_date AS date_key, s.store_name,
       s.normalized_brand AS brand_name, s.granular_category, s.parent_category, u.user_key,
       s.receipt_id, s.item_price, s.quantity, s.unit_price, s.price_per_unit_measure,
       s.health_score, s.weight_or_volume, s.unit_of_measure, s.is_premium, s.is_discount,
       s.item_name, s.normalized_name, u.panel_weight, s.created_at
FROM stg_transactions s JOIN dim_user u ON u.user_id = s.user_id
""", "stg_transactions", "dim_user")

_model("enriched_transactions", """
SELECT f.transaction_id, f.date_key, f.receipt_id, f.user_key, f.item_price, f.quantity,
       f.unit_price, f.price_per_unit_measure, f.health_score, f.is_premium, f.is_discount,
       f.panel_weight, f.store_name, f.brand_name, f.granular_category, f.parent_category,
       t.year_month, t.year, t.month_number, t.month_name, t.quarter_number, t.week_of_year,
       t.is_weekend, t.is_belgian_holiday, s.retailer_group, s.store_type, s.is_discounter,
       b.is_private_label, b.retailer_owner AS brand_retailer_owner, b.manufacturer, c.group_name
FROM fact_transactions f
LEFT JOIN dim_time t ON t.date_key = f.date_key
LEFT JOIN dim_store s ON s.store_name = f.store_name
LEFT JOIN dim_brand b ON b.brand_name = f.brand_name
LEFT JOIN dim_category c ON c.granular_category = f.granular_category
""", "fact_transactions", "dim_time", "dim_store", "dim_brand", "dim_category")

_model("panel_size", """
SELECT year_month, count(DISTINCT user_key) AS panel_size FROM enriched_transactions GROUP BY 1
""", "enriched_transactions")

_model("purchase_frequency", """
WITH per_buyer AS (
  SELECT year_month, granular_category, store_name, brand_name, user_key,
         count(DISTINCT receipt_id) AS trips
  FROM enriched_transactions WHERE brand_name IS NOT NULL AND brand_name <> ''
  GROUP BY ALL
)
SELECT year_month, granular_category, store_name, brand_name, count(*) AS unique_buyers,
       sum(trips) AS total_trips, sum(trips) / count(*) AS avg_trips_per_buyer
FROM per_buyer GROUP BY ALL
""", "enriched_transactions")

_model("reference_prices", f"""
SELECT brand_name, store_name, granular_category, median(unit_price) AS median_unit_price,
       avg(unit_price) AS avg_unit_price, stddev_samp(unit_price) AS stddev_unit_price,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       count(*) AS observation_count,
       median(price_per_unit_measure) AS median_price_per_unit_measure,
       avg(price_per_unit_measure) AS avg_price_per_unit_measure
FROM fact_transactions
WHERE brand_name IS NOT NULL AND brand_name <> '' AND unit_price > 0
  AND date_key >= {AS_OF} - INTERVAL 90 DAY
GROUP BY ALL HAVING count(*) >= 3
""", "fact_transactions")

_model("category_performance", f"""
WITH cells AS (
  SELECT year_month, granular_category, parent_category, group_name, store_name, retailer_group,
         store_type, is_discounter, brand_name, is_private_label, brand_retailer_owner, manufacturer,
         count(DISTINCT user_key) AS buyers, count(DISTINCT receipt_id) AS trips,
         sum({micro_units('item_price')}) AS spend, sum(quantity) AS units,
         sum({micro_units('unit_price')}) AS up_sum, count(unit_price) AS up_n,
         sum({micro_units('price_per_unit_measure')}) AS ppu_sum, count(price_per_unit_measure) AS ppu_n,
         sum(CASE WHEN is_premium THEN {micro_units('item_price')} ELSE 0 END) AS premium,
         sum(CASE WHEN is_discount THEN {micro_units('item_price')} ELSE 0 END) AS discount,
         sum({micro_units('health_score')}) AS hs_sum, count(health_score) AS hs_n,
         count(*) AS lines
  FROM enriched_transactions WHERE brand_name IS NOT NULL AND brand_name <> ''
  GROUP BY ALL
), totals AS (
  SELECT year_month, granular_category, sum({micro_units('item_price')}) AS category_spend
  FROM enriched_transactions GROUP BY ALL
)
SELECT c.year_month, c.granular_category, c.parent_category, c.group_name, c.store_name,
       c.retailer_group, c.store_type, c.is_discounter, c.brand_name, c.is_private_label,
       c.brand_retailer_owner, c.manufacturer, c.buyers AS unique_buyers, p.panel_size,
       {rounded_ratio('c.buyers', 'p.panel_size', 2, 100)} AS penetration_pct,
       {rounded_ratio('c.trips', 'c.buyers', 2)} AS purchase_frequency,
       {rounded_ratio('c.spend', 'c.buyers * 1000000', 2)} AS avg_spend_per_buyer,
       {rounded_ratio('c.spend', '1000000', 2)} AS total_spend,
       c.units AS total_units,
       {rounded_ratio('c.up_sum', 'c.up_n * 1000000', 2)} AS avg_unit_price,
       {rounded_ratio('c.ppu_sum', 'c.ppu_n * 1000000', 2)} AS avg_price_per_unit_measure,
       {rounded_ratio('c.spend', 't.category_spend', 2, 100)} AS category_share_pct,
       {rounded_ratio('c.premium', 'c.spend', 2, 100)} AS premium_spend_pct,
       {rounded_ratio('c.discount', 'c.spend', 2, 100)} AS discount_pct,
       {rounded_ratio('c.hs_sum', 'c.hs_n * 1000000', 1)} AS avg_health_score,
       c.lines AS total_transactions
FROM cells c
LEFT JOIN panel_size p ON p.year_month = c.year_month
LEFT JOIN totals t ON t.year_month = c.year_month AND t.granular_category = c.granular_category
""", "enriched_transactions", "panel_size")

_model("daily_category_store", f"""
SELECT date_key, year_month, parent_category, group_name, store_name, retailer_group,
       is_discounter, is_weekend, is_belgian_holiday,
       count(DISTINCT user_key) AS unique_buyers,
       sum({micro_units('item_price')}) / 1000000.0 AS total_spend,
       sum(quantity) AS total_units,
       avg(unit_price) AS avg_unit_price,
       count(*) AS total_transactions,
       count(DISTINCT receipt_id) AS total_receipts,
       avg(health_score) AS avg_health_score,
       CASE WHEN sum({micro_units('item_price')}) <> 0 THEN
         100.0 * sum(CASE WHEN is_premium THEN {micro_units('item_price')} ELSE 0 END)
               / sum({micro_units('item_price')}) END AS premium_spend_pct
FROM enriched_transactions GROUP BY ALL
""", "enriched_transactions")

_model("panel_summary", f"""
WITH m AS (
  SELECT year_month, count(DISTINCT user_key) AS panelists, count(DISTINCT receipt_id) AS receipts,
         count(*) AS items, sum({micro_units('item_price')}) AS spend,
         count(DISTINCT store_name) AS distinct_stores,
         count(DISTINCT retailer_group) AS distinct_retailer_groups,
         count(DISTINCT granular_category) AS distinct_granular_categories,
         count(DISTINCT parent_category) AS distinct_parent_categories,
         count(DISTINCT brand_name) AS distinct_brands,
         count(*) FILTER (WHERE brand_name IS NOT NULL AND brand_name <> '') AS branded,
         count(health_score) AS hs_lines, count(price_per_unit_measure) AS ppu_lines
  FROM enriched_transactions GROUP BY 1
)
SELECT year_month, panelists AS active_panelists, receipts AS total_receipts, items AS total_items,
       spend / 1000000.0 AS total_spend, distinct_stores, distinct_retailer_groups,
       distinct_granular_categories, distinct_parent_categories, distinct_brands,
       {rounded_ratio('receipts', 'panelists', 1)} AS avg_receipts_per_panelist,
       {rounded_ratio('items', 'panelists', 1)} AS avg_items_per_panelist,
       {rounded_ratio('spend', 'panelists * 1000000', 2)} AS avg_spend_per_panelist,
       {rounded_ratio('branded', 'items', 1, 100)} AS brand_fill_rate_pct,
       {rounded_ratio('hs_lines', 'items', 1, 100)} AS health_score_fill_rate_pct,
       {rounded_ratio('ppu_lines', 'items', 1, 100)} AS price_per_unit_fill_rate_pct
FROM m
""", "enriched_transactions")


_model("brand_activity", """
SELECT normalized_brand AS brand_name, count(*) AS transaction_count,
       count(DISTINCT user_id) AS unique_buyers
FROM receipt_lines WHERE normalized_brand IS NOT NULL AND normalized_brand <> ''
GROUP BY 1
""")

_model("unmatched_brands", """
SELECT DISTINCT normalized_brand AS brand_name FROM receipt_lines
WHERE normalized_brand IS NOT NULL AND normalized_brand <> ''
  AND normalized_brand NOT IN (SELECT master_brand FROM brand_master WHERE master_brand IS NOT NULL)
""")

_model("drop_ignored_brands", r"""
SELECT brand_name FROM unmatched_brands
WHERE lower(regexp_replace(brand_name, '^\s+|\s+$', '', 'g'))
      NOT IN ('n/a', '?', '-', 'merk onbekend', 'geen merk', 'marque inconnue')
""", "unmatched_brands")

_model("classify_private_label", """
WITH brands AS (
  SELECT DISTINCT normalized_brand AS brand_name FROM receipt_lines
  WHERE normalized_brand IS NOT NULL AND normalized_brand <> ''
), rules AS (
  SELECT lower(master_brand) AS k, master_brand, coalesce(retailer_owner, '') AS owner
  FROM brand_master WHERE is_private_label
)
SELECT b.brand_name, count(r.k) > 0 AS is_private_label,
       coalesce(first(r.owner ORDER BY r.master_brand, r.owner), '') AS retailer_owner
FROM brands b LEFT JOIN rules r ON r.k = lower(b.brand_name)
GROUP BY b.brand_name
""")

_model("seed_store_lookup_build", """
SELECT n.store_name, coalesce(c.retailer_group, 'Unknown') AS retailer_group,
       coalesce(c.store_type, 'Unknown') AS store_type, coalesce(c.is_discounter, false) AS is_discounter
FROM (SELECT DISTINCT store_name FROM receipts WHERE store_name IS NOT NULL AND store_name <> '') n
LEFT JOIN store_chains c ON c.store_name = n.store_name
""")

_model("confirm_product_categories", """
SELECT normalized_name,
       CASE WHEN count(DISTINCT granular_category) > 1 THEN 'conflict'
            WHEN count(*) >= 3 THEN 'auto' ELSE 'new' END AS status,
       CASE WHEN count(DISTINCT granular_category) > 1 THEN NULL ELSE min(granular_category) END
         AS granular_category,
       count(*) AS observation_count, count(DISTINCT granular_category) AS category_count
FROM stg_transactions
WHERE NOT is_discount AND normalized_name IS NOT NULL AND normalized_name <> ''
GROUP BY 1
""", "stg_transactions")

_model("category_review_queue", """
WITH pairs AS (
  SELECT normalized_name, granular_category, count(*) AS line_count,
         min(receipt_id) AS example_receipt_id
  FROM stg_transactions
  WHERE NOT is_discount AND normalized_name IN
        (SELECT normalized_name FROM confirm_product_categories WHERE status = 'conflict')
  GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY normalized_name
                                  ORDER BY line_count DESC, granular_category) AS INTEGER) AS category_rank
FROM pairs
""", "stg_transactions", "confirm_product_categories")

_model("apply_category_overrides", """
SELECT s.transaction_id, s.normalized_name, s.granular_category AS original_category,
       coalesce(p.c, s.granular_category) AS granular_category, p.c IS NOT NULL AS is_overridden
FROM stg_transactions s
LEFT JOIN (SELECT normalized_name, min(granular_category) AS c FROM product_categories GROUP BY 1) p
  ON p.normalized_name = s.normalized_name
""", "stg_transactions")

_model("expand_brand_aliases", """
SELECT master_brand AS index_string, 'canonical' AS kind, master_brand, is_private_label,
       retailer_owner, manufacturer
FROM brand_master
UNION ALL
SELECT a AS index_string, 'alias' AS kind, master_brand, is_private_label, retailer_owner, manufacturer
FROM (SELECT *, unnest(list_distinct(list_filter(aliases, lambda x: x IS NOT NULL))) AS a FROM brand_master)
""")

_model("dim_brand_category", """
WITH pairs AS (
  SELECT DISTINCT master_brand, c AS granular_category
  FROM (SELECT master_brand, unnest(categories) AS c FROM brand_master) WHERE c IS NOT NULL
)
SELECT md5(p.master_brand || '|' || p.granular_category) AS brand_category_key, p.master_brand,
       p.granular_category, t.parent_category, t.group_name, l.manufacturer, l.retailer_owner,
       l.is_private_label
FROM pairs p
LEFT JOIN category_tree t ON t.granular_category = p.granular_category
LEFT JOIN brand_lookup l ON l.brand_name = p.master_brand
""", "brand_lookup")

_model("check_relationship", """
SELECT date_key, count(*) AS orphan_lines FROM fact_transactions
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_time)
GROUP BY 1
""", "fact_transactions", "dim_time")

_model("check_orphan_categories", """
SELECT granular_category, count(*) AS orphan_transactions FROM fact_transactions f
WHERE NOT EXISTS (SELECT 1 FROM dim_category c WHERE c.granular_category = f.granular_category)
GROUP BY 1
""", "fact_transactions", "dim_category")

_model("check_future_dates", f"""
SELECT transaction_id, date_key, store_name FROM fact_transactions WHERE date_key > {AS_OF}
""", "fact_transactions")

_model("check_penetration_bounds", """
SELECT year_month, granular_category, store_name, brand_name, penetration_pct
FROM category_performance WHERE penetration_pct < 0 OR penetration_pct > 100
""", "category_performance")

_model("category_report_slice", """
SELECT * FROM category_performance WHERE parent_category = 'Snacks' AND year_month = '2025-03'
""", "category_performance")

_model("report_brand_totals", f"""
SELECT parent_category, year_month, brand_name,
       sum({micro_units('total_spend')}) AS spend_u
FROM category_performance WHERE brand_name IS NOT NULL GROUP BY ALL
""", "category_performance")

_model("report_store_totals", f"""
SELECT parent_category, year_month, store_name,
       sum({micro_units('total_spend')}) AS spend_u
FROM category_performance WHERE store_name IS NOT NULL GROUP BY ALL
""", "category_performance")

_model("top_brands", """
SELECT parent_category, year_month, rank, brand_name, total_spend FROM (
  SELECT parent_category, year_month,
         CAST(row_number() OVER (PARTITION BY parent_category, year_month
                                 ORDER BY spend_u DESC, brand_name) AS INTEGER) AS rank,
         brand_name, spend_u / 1000000.0 AS total_spend
  FROM report_brand_totals
) WHERE rank <= 10
""", "report_brand_totals")

_model("top_stores", """
SELECT parent_category, year_month, rank, store_name, total_spend FROM (
  SELECT parent_category, year_month,
         CAST(row_number() OVER (PARTITION BY parent_category, year_month
                                 ORDER BY spend_u DESC, store_name) AS INTEGER) AS rank,
         store_name, spend_u / 1000000.0 AS total_spend
  FROM report_store_totals
) WHERE rank <= 10
""", "report_store_totals")

_model("category_report_summary", f"""
WITH h AS (
  SELECT parent_category, year_month, sum({micro_units('total_spend')}) / 1000000.0 AS total_spend,
         count(DISTINCT brand_name) AS unique_brands, count(DISTINCT store_name) AS unique_stores,
         sum({micro_units('penetration_pct')}) / 1000000.0 / count(penetration_pct) AS avg_penetration
  FROM category_performance GROUP BY ALL
), b AS (
  SELECT parent_category, year_month, first(brand_name ORDER BY spend_u DESC, brand_name) AS top_brand
  FROM report_brand_totals GROUP BY ALL
), s AS (
  SELECT parent_category, year_month, first(store_name ORDER BY spend_u DESC, store_name) AS top_store
  FROM report_store_totals GROUP BY ALL
)
SELECT h.*, b.top_brand, s.top_store FROM h
LEFT JOIN b ON b.parent_category IS NOT DISTINCT FROM h.parent_category AND b.year_month IS NOT DISTINCT FROM h.year_month
LEFT JOIN s ON s.parent_category IS NOT DISTINCT FROM h.parent_category AND s.year_month IS NOT DISTINCT FROM h.year_month
""", "category_performance", "report_brand_totals", "report_store_totals")

_model("flag_promotions", f"""
SELECT f.transaction_id, f.date_key, f.brand_name, f.store_name, f.granular_category, f.unit_price,
       r.median_unit_price,
       {rounded_ratio(micro_units('r.median_unit_price') + ' - ' + micro_units('f.unit_price'), micro_units('r.median_unit_price'), 2, 100)}
         AS price_drop_pct,
       {micro_units('f.unit_price')} * 10 <= {micro_units('r.median_unit_price')} * 8 AS is_promotion
FROM fact_transactions f
JOIN reference_prices r ON r.brand_name = f.brand_name
  AND r.store_name IS NOT DISTINCT FROM f.store_name AND r.granular_category = f.granular_category
WHERE f.unit_price IS NOT NULL
""", "fact_transactions", "reference_prices")

_model("promo_intelligence", f"""
SELECT strftime(date_key, '%Y-%m') AS year_month, brand_name, granular_category,
       count(*) AS priced_lines, count(*) FILTER (WHERE is_promotion) AS promo_lines,
       {rounded_ratio('count(*) FILTER (WHERE is_promotion)', 'count(*)', 2, 100)} AS promo_line_pct,
       {rounded_ratio(f"sum({micro_units('price_drop_pct')}) FILTER (WHERE is_promotion)", "count(*) FILTER (WHERE is_promotion) * 1000000", 2)}
         AS avg_promo_drop_pct
FROM flag_promotions GROUP BY ALL
""", "flag_promotions")

_model("line_validation_quarantine", """
WITH n AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.id, l.user_id, l.receipt_id, l.store_name, l.item_name,
      l.item_price, l.quantity, l.unit_price, l.normalized_name, l.normalized_brand, l.is_premium,
      l.is_discount, l.is_deposit, l.granular_category, l.category, l.health_score, l.unit_of_measure,
      l.weight_or_volume, l.price_per_unit_measure, l.date, l.created_at, l.updated_at) AS copy_no
  FROM receipt_lines l
), r AS (
  SELECT n.id, n.receipt_id,
         CASE WHEN n.id IS NULL OR n.user_id IS NULL OR n.receipt_id IS NULL THEN 'missing_key'
              WHEN n.receipt_id NOT IN (SELECT id FROM receipts WHERE id IS NOT NULL) THEN 'unknown_receipt'
              WHEN n.item_price IS NULL THEN 'missing_price'
              WHEN n.date IS NULL THEN 'missing_date'
              WHEN n.copy_no > 1 THEN 'duplicate' END AS reason
  FROM n
)
SELECT id, receipt_id, reason IS NULL AS is_valid, reason FROM r
""")


_model("panel_weights", """
WITH u AS (SELECT user_key, min(gender) AS gender FROM dim_user GROUP BY 1),
census AS (SELECT * FROM (VALUES ('MALE', 0.49), ('FEMALE', 0.51)) t(gender, share)),
cells AS (
  SELECT u.gender, c.share, count(*) AS n FROM u JOIN census c ON c.gender = u.gender GROUP BY ALL
)
SELECT u.user_key, u.gender,
       coalesce(CAST(cells.share AS DOUBLE) * (SELECT sum(n) FROM cells) / cells.n, 1.0) AS panel_weight
FROM u LEFT JOIN cells ON cells.gender = u.gender
""", "dim_user")

_model("weighted_category_performance", f"""
WITH cell_buyers AS (
  SELECT DISTINCT year_month, granular_category, store_name, brand_name, user_key
  FROM enriched_transactions
  WHERE year_month IS NOT NULL AND brand_name IS NOT NULL AND brand_name <> ''
), month_buyers AS (
  SELECT DISTINCT year_month, user_key FROM enriched_transactions WHERE year_month IS NOT NULL
), months AS (
  SELECT m.year_month, count(*) AS panel, sum(w.panel_weight) AS weighted_panel
  FROM month_buyers m JOIN panel_weights w USING (user_key) GROUP BY 1
)
SELECT c.year_month, c.granular_category, c.store_name, c.brand_name, count(*) AS unique_buyers,
       sum(w.panel_weight) AS weighted_buyers, any_value(m.weighted_panel) AS weighted_panel,
       {rounded_ratio('count(*)', 'any_value(m.panel)', 2, 100)} AS penetration_pct,
       round(100.0 * sum(w.panel_weight) / any_value(m.weighted_panel), 2) AS weighted_penetration_pct
FROM cell_buyers c JOIN panel_weights w USING (user_key) JOIN months m USING (year_month)
GROUP BY c.year_month, c.granular_category, c.store_name, c.brand_name
""", "enriched_transactions", "panel_weights")

_model("check_brand_master", """
SELECT DISTINCT * FROM (
  SELECT master_brand, 'owner_and_manufacturer' AS rule, '' AS detail FROM brand_master
  WHERE coalesce(retailer_owner, '') <> '' AND coalesce(manufacturer, '') <> ''
  UNION ALL
  SELECT master_brand, 'private_label_owner_mismatch', '' FROM brand_master
  WHERE (is_private_label IS TRUE AND coalesce(retailer_owner, '') = '')
     OR (is_private_label IS NOT TRUE AND coalesce(retailer_owner, '') <> '')
  UNION ALL
  SELECT master_brand, 'embedding_string_not_lower', coalesce(embedding_string, '') FROM brand_master
  WHERE embedding_string IS NULL OR embedding_string <> lower(master_brand)
  UNION ALL
  SELECT master_brand, 'unknown_category', c FROM (SELECT master_brand, unnest(categories) AS c FROM brand_master)
  WHERE c IS NOT NULL AND c NOT IN (SELECT granular_category FROM category_tree)
  UNION ALL
  SELECT master_brand, 'duplicate_master_brand', '' FROM brand_master GROUP BY 1 HAVING count(*) > 1
)
""")

_model("seed_brand_lookup_build", """
WITH names AS (
  SELECT normalized_brand AS brand_name FROM receipt_lines
  WHERE normalized_brand IS NOT NULL AND normalized_brand <> ''
  UNION
  SELECT primary_brand FROM catalogue_ingest WHERE primary_brand IS NOT NULL AND primary_brand <> ''
), rules AS (
  SELECT lower(master_brand) AS k, master_brand, coalesce(retailer_owner, '') AS owner
  FROM brand_master WHERE is_private_label
)
SELECT n.brand_name, count(r.k) > 0 AS is_private_label,
       coalesce(first(r.owner ORDER BY r.master_brand, r.owner), '') AS retailer_owner, '' AS manufacturer
FROM names n LEFT JOIN rules r ON r.k = lower(n.brand_name)
GROUP BY n.brand_name
""", "catalogue_ingest")

_model("brand_index_build", """
SELECT l.brand_name,
       CAST(list_transform(v.embedding, lambda x: CAST(x AS DOUBLE) / sqrt(list_sum(list_transform(v.embedding, lambda y: CAST(y AS DOUBLE) * CAST(y AS DOUBLE)))))
            AS FLOAT[]) AS embedding,
       l.is_private_label, coalesce(l.retailer_owner, '') AS retailer_owner,
       coalesce(l.manufacturer, '') AS manufacturer
FROM brand_lookup l JOIN brand_vectors v ON v.text = l.brand_name
""", "brand_lookup")

_model("brand_top_k", """
WITH q AS (
  SELECT d.brand_name, v.embedding FROM drop_ignored_brands d JOIN brand_vectors v ON v.text = d.brand_name
), i AS (
  SELECT b.brand_name, v.embedding FROM brand_index_build b JOIN brand_vectors v ON v.text = b.brand_name
), scored AS (
  SELECT q.brand_name AS input_brand, i.brand_name AS matched_brand,
         list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(i.embedding AS DOUBLE[])) AS similarity
  FROM q, i
)
SELECT input_brand, rank, matched_brand, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY input_brand ORDER BY similarity DESC, matched_brand) AS INTEGER) AS rank
  FROM scored
) WHERE rank <= 3
""", "drop_ignored_brands", "brand_index_build")

_model("match_brands", """
SELECT d.brand_name AS input_brand, coalesce(t.matched_brand, '') AS matched_brand,
       coalesce(round(t.similarity, 4), 0.0) AS similarity,
       coalesce(t.similarity >= 0.95, false) AS is_confident,
       CASE WHEN t.matched_brand IS NULL THEN false ELSE coalesce(b.is_private_label, false) END AS is_private_label,
       coalesce(b.retailer_owner, '') AS retailer_owner, coalesce(b.manufacturer, '') AS manufacturer
FROM drop_ignored_brands d
LEFT JOIN brand_top_k t ON t.input_brand = d.brand_name AND t.rank = 1
LEFT JOIN brand_index_build b ON b.brand_name = t.matched_brand
""", "drop_ignored_brands", "brand_top_k", "brand_index_build")

_model("brand_review_queue", """
SELECT * FROM match_brands WHERE NOT is_confident
""", "match_brands")

_model("brand_matching_run", """
SELECT (SELECT count(*) FROM unmatched_brands) AS unmatched_count,
       (SELECT count(*) FROM unmatched_brands) - (SELECT count(*) FROM match_brands) AS ignored_count,
       (SELECT count(*) FROM match_brands) AS matched_count,
       (SELECT count(*) FROM match_brands WHERE is_confident) AS confident_count,
       (SELECT count(*) FROM match_brands WHERE NOT is_confident) AS review_count
""", "unmatched_brands", "match_brands")

_model("resolve_brands", """
SELECT s.transaction_id, s.normalized_brand AS original_brand,
       coalesce(m.matched_brand, s.normalized_brand) AS resolved_brand, m.matched_brand IS NOT NULL AS is_resolved
FROM stg_transactions s
LEFT JOIN (SELECT input_brand, matched_brand FROM match_brands WHERE is_confident) m
  ON m.input_brand = s.normalized_brand
""", "stg_transactions", "match_brands")

_model("daily_extract_load", """
SELECT * FROM (VALUES
  ('receipt_lines', (SELECT count(*) FROM receipt_lines)),
  ('receipts', (SELECT count(*) FROM receipts WHERE status = 'COMPLETED')),
  ('app_users', (SELECT count(*) FROM app_users)),
  ('user_profiles', (SELECT count(*) FROM user_profiles))
) t(table_name, rows_loaded)
""")

_model("load_table_append", """
SELECT count(*) AS rows_loaded FROM receipt_lines
""")


_model("check_unique", """
SELECT 'receipt_lines' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM receipt_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'receipts' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM receipts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'app_users' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM app_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'app_users' AS model, 'firebase_uid' AS column_name, CAST(firebase_uid AS VARCHAR) AS value, count(*) AS occurrences FROM app_users WHERE firebase_uid IS NOT NULL GROUP BY firebase_uid HAVING count(*) > 1
UNION ALL
SELECT 'user_profiles' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM user_profiles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_receipts' AS model, 'receipt_id' AS column_name, CAST(receipt_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_receipts WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_users' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_brands_off' AS model, 'brand_name' AS column_name, CAST(brand_name AS VARCHAR) AS value, count(*) AS occurrences FROM stg_brands_off WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) > 1
UNION ALL
SELECT 'stg_stores_osm' AS model, 'osm_id' AS column_name, CAST(osm_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_stores_osm WHERE osm_id IS NOT NULL GROUP BY osm_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_time' AS model, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_time WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_store' AS model, 'store_name' AS column_name, CAST(store_name AS VARCHAR) AS value, count(*) AS occurrences FROM dim_store WHERE store_name IS NOT NULL GROUP BY store_name HAVING count(*) > 1
UNION ALL
SELECT 'dim_brand' AS model, 'brand_name' AS column_name, CAST(brand_name AS VARCHAR) AS value, count(*) AS occurrences FROM dim_brand WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) > 1
UNION ALL
SELECT 'dim_category' AS model, 'granular_category' AS column_name, CAST(granular_category AS VARCHAR) AS value, count(*) AS occurrences FROM dim_category WHERE granular_category IS NOT NULL GROUP BY granular_category HAVING count(*) > 1
UNION ALL
SELECT 'dim_user' AS model, 'user_key' AS column_name, CAST(user_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_user WHERE user_key IS NOT NULL GROUP BY user_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_user' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_user WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_transactions' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, count(*) AS occurrences FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'panel_summary' AS model, 'year_month' AS column_name, CAST(year_month AS VARCHAR) AS value, count(*) AS occurrences FROM panel_summary WHERE year_month IS NOT NULL GROUP BY year_month HAVING count(*) > 1
""", 'dim_brand', 'dim_category', 'dim_store', 'dim_time', 'dim_user', 'fact_transactions', 'panel_summary', 'stg_brands_off', 'stg_receipts', 'stg_stores_osm', 'stg_transactions', 'stg_users')

_model("check_not_null", """
SELECT * FROM (SELECT 'receipt_lines' AS model, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM receipt_lines) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'receipt_lines' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM receipt_lines) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'receipt_lines' AS model, 'receipt_id' AS column_name, count(*) FILTER (WHERE receipt_id IS NULL) AS null_rows FROM receipt_lines) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'receipts' AS model, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM receipts) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'receipts' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM receipts) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'app_users' AS model, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM app_users) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'app_users' AS model, 'firebase_uid' AS column_name, count(*) FILTER (WHERE firebase_uid IS NULL) AS null_rows FROM app_users) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'user_profiles' AS model, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM user_profiles) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'user_profiles' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM user_profiles) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows FROM stg_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_transactions' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM stg_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_transactions' AS model, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_rows FROM stg_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_transactions' AS model, 'granular_category' AS column_name, count(*) FILTER (WHERE granular_category IS NULL) AS null_rows FROM stg_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_transactions' AS model, 'item_price' AS column_name, count(*) FILTER (WHERE item_price IS NULL) AS null_rows FROM stg_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_receipts' AS model, 'receipt_id' AS column_name, count(*) FILTER (WHERE receipt_id IS NULL) AS null_rows FROM stg_receipts) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_receipts' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM stg_receipts) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_receipts' AS model, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_rows FROM stg_receipts) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_users' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM stg_users) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_brands_off' AS model, 'brand_name' AS column_name, count(*) FILTER (WHERE brand_name IS NULL) AS null_rows FROM stg_brands_off) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'stg_stores_osm' AS model, 'osm_id' AS column_name, count(*) FILTER (WHERE osm_id IS NULL) AS null_rows FROM stg_stores_osm) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_time' AS model, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM dim_time) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_store' AS model, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_rows FROM dim_store) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_store' AS model, 'retailer_group' AS column_name, count(*) FILTER (WHERE retailer_group IS NULL) AS null_rows FROM dim_store) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_brand' AS model, 'brand_name' AS column_name, count(*) FILTER (WHERE brand_name IS NULL) AS null_rows FROM dim_brand) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_category' AS model, 'granular_category' AS column_name, count(*) FILTER (WHERE granular_category IS NULL) AS null_rows FROM dim_category) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_category' AS model, 'parent_category' AS column_name, count(*) FILTER (WHERE parent_category IS NULL) AS null_rows FROM dim_category) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_category' AS model, 'group_name' AS column_name, count(*) FILTER (WHERE group_name IS NULL) AS null_rows FROM dim_category) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_user' AS model, 'user_key' AS column_name, count(*) FILTER (WHERE user_key IS NULL) AS null_rows FROM dim_user) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'dim_user' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM dim_user) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'fact_transactions' AS model, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows FROM fact_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'fact_transactions' AS model, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM fact_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'fact_transactions' AS model, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_rows FROM fact_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'fact_transactions' AS model, 'granular_category' AS column_name, count(*) FILTER (WHERE granular_category IS NULL) AS null_rows FROM fact_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'fact_transactions' AS model, 'user_key' AS column_name, count(*) FILTER (WHERE user_key IS NULL) AS null_rows FROM fact_transactions) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'category_performance' AS model, 'year_month' AS column_name, count(*) FILTER (WHERE year_month IS NULL) AS null_rows FROM category_performance) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'category_performance' AS model, 'granular_category' AS column_name, count(*) FILTER (WHERE granular_category IS NULL) AS null_rows FROM category_performance) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'category_performance' AS model, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_rows FROM category_performance) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'daily_category_store' AS model, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM daily_category_store) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'daily_category_store' AS model, 'parent_category' AS column_name, count(*) FILTER (WHERE parent_category IS NULL) AS null_rows FROM daily_category_store) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'daily_category_store' AS model, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS null_rows FROM daily_category_store) WHERE null_rows > 0
UNION ALL
SELECT * FROM (SELECT 'panel_summary' AS model, 'year_month' AS column_name, count(*) FILTER (WHERE year_month IS NULL) AS null_rows FROM panel_summary) WHERE null_rows > 0
""", 'category_performance', 'daily_category_store', 'dim_brand', 'dim_category', 'dim_store', 'dim_time', 'dim_user', 'fact_transactions', 'panel_summary', 'stg_brands_off', 'stg_receipts', 'stg_stores_osm', 'stg_transactions', 'stg_users')

_model("data_quality_report", """
SELECT check_name, failures, failures = 0 AS passed FROM (
  SELECT 'check_unique' AS check_name, (SELECT count(*) FROM check_unique) AS failures
  UNION ALL SELECT 'check_not_null', (SELECT count(*) FROM check_not_null)
  UNION ALL SELECT 'check_relationship', (SELECT count(*) FROM check_relationship)
  UNION ALL SELECT 'check_orphan_categories', (SELECT count(*) FROM check_orphan_categories)
  UNION ALL SELECT 'check_future_dates', (SELECT count(*) FROM check_future_dates)
  UNION ALL SELECT 'check_penetration_bounds', (SELECT count(*) FROM check_penetration_bounds)
)
""", "check_unique", "check_not_null", "check_relationship", "check_orphan_categories",
   "check_future_dates", "check_penetration_bounds")

_model("daily_warehouse_build", """
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
UNION ALL
SELECT 'dim_store' AS table_name, count(*) AS row_count FROM dim_store
UNION ALL
SELECT 'dim_brand' AS table_name, count(*) AS row_count FROM dim_brand
UNION ALL
SELECT 'dim_category' AS table_name, count(*) AS row_count FROM dim_category
UNION ALL
SELECT 'dim_user' AS table_name, count(*) AS row_count FROM dim_user
UNION ALL
SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
UNION ALL
SELECT 'panel_size' AS table_name, count(*) AS row_count FROM panel_size
UNION ALL
SELECT 'purchase_frequency' AS table_name, count(*) AS row_count FROM purchase_frequency
UNION ALL
SELECT 'reference_prices' AS table_name, count(*) AS row_count FROM reference_prices
UNION ALL
SELECT 'category_performance' AS table_name, count(*) AS row_count FROM category_performance
UNION ALL
SELECT 'daily_category_store' AS table_name, count(*) AS row_count FROM daily_category_store
UNION ALL
SELECT 'panel_summary' AS table_name, count(*) AS row_count FROM panel_summary
""", 'dim_time', 'dim_store', 'dim_brand', 'dim_category', 'dim_user', 'fact_transactions', 'panel_size', 'purchase_frequency', 'reference_prices', 'category_performance', 'daily_category_store', 'panel_summary')

_model("publish_and_query", """
SELECT c.parent_category, count(DISTINCT c.brand_name) AS brands, sum(c.total_spend) AS total_spend,
       max(c.penetration_pct) AS best_penetration
FROM category_performance c WHERE c.year_month = '2025-03'
GROUP BY c.parent_category
""", "category_performance")


_model("monthly_client_delivery", f"""
WITH kinds AS (
  SELECT parent_category, 'extract' AS file_kind, total_spend FROM category_performance WHERE year_month = '2026-06'
  UNION ALL
  SELECT parent_category, 'summary', total_spend FROM category_report_summary WHERE year_month = '2026-06'
  UNION ALL
  SELECT parent_category, 'top_brands', total_spend FROM top_brands WHERE year_month = '2026-06'
  UNION ALL
  SELECT parent_category, 'top_stores', total_spend FROM top_stores WHERE year_month = '2026-06'
), files AS (
  SELECT DISTINCT c.parent_category, k.file_kind
  FROM category_performance c, (SELECT DISTINCT file_kind FROM kinds) k WHERE c.year_month = '2026-06'
)
SELECT f.parent_category, f.file_kind, count(k.file_kind) AS row_count,
       coalesce(round(sum({micro_units('k.total_spend')}) / 1000000.0, 2), 0) AS total_spend
FROM files f LEFT JOIN kinds k
  ON k.file_kind = f.file_kind AND k.parent_category IS NOT DISTINCT FROM f.parent_category
WHERE NOT EXISTS (SELECT 1 FROM category_performance WHERE penetration_pct < 0 OR penetration_pct > 100)
GROUP BY ALL
""", "category_performance", "category_report_summary", "top_brands", "top_stores")

_model("brand_master_run", r"""
WITH aliases AS (
  SELECT lower(regexp_replace(a, '^\s+|\s+$', '', 'g')) AS brand_key, min(master_brand) AS master_brand
  FROM (SELECT master_brand, unnest(aliases) AS a FROM brand_master) GROUP BY 1
)
SELECT u.brand_name,
       CASE WHEN d.brand_name IS NULL THEN 'ignored' WHEN a.master_brand IS NOT NULL THEN 'alias'
            WHEN m.is_confident THEN 'matched' ELSE 'review' END AS status,
       CASE WHEN d.brand_name IS NULL THEN NULL
            ELSE coalesce(a.master_brand, CASE WHEN m.is_confident THEN m.matched_brand END) END AS master_brand
FROM unmatched_brands u
LEFT JOIN drop_ignored_brands d ON d.brand_name = u.brand_name
LEFT JOIN aliases a ON a.brand_key <> '' AND a.brand_key = lower(regexp_replace(u.brand_name, '^\s+|\s+$', '', 'g'))
LEFT JOIN match_brands m ON m.input_brand = u.brand_name
""", "unmatched_brands", "drop_ignored_brands", "match_brands")


def _ordered_dependencies(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in DEPENDS[n]:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    return order


def model_ctes(name: str) -> str:
    """CTEs of one model and all models before it."""
    return ",\n".join(f"{n} AS ({MODELS[n].strip()})" for n in _ordered_dependencies(name))


def reference_query(name: str) -> str:
    """The full statement for one model: its upstream models as CTEs, then the model."""
    return f"WITH {model_ctes(name)}\nSELECT * FROM {name}"


STG_TRANSACTIONS_SQL = reference_query("stg_transactions")
STG_RECEIPTS_SQL = reference_query("stg_receipts")
STG_USERS_SQL = reference_query("stg_users")
STORE_MAP_INGEST_SQL = reference_query("store_map_ingest")
STG_STORES_OSM_SQL = reference_query("stg_stores_osm")
CATALOGUE_INGEST_SQL = reference_query("catalogue_ingest")
STG_BRANDS_OFF_SQL = reference_query("stg_brands_off")
DIM_TIME_SQL = reference_query("dim_time")
DIM_CATEGORY_SQL = reference_query("dim_category")
DIM_STORE_SQL = reference_query("dim_store")
DIM_BRAND_SQL = reference_query("dim_brand")
DIM_USER_SQL = reference_query("dim_user")
FACT_TRANSACTIONS_SQL = reference_query("fact_transactions")
ENRICHED_TRANSACTIONS_SQL = reference_query("enriched_transactions")
PANEL_SIZE_SQL = reference_query("panel_size")
PURCHASE_FREQUENCY_SQL = reference_query("purchase_frequency")
REFERENCE_PRICES_SQL = reference_query("reference_prices")
CATEGORY_PERFORMANCE_SQL = reference_query("category_performance")
DAILY_CATEGORY_STORE_SQL = reference_query("daily_category_store")
PANEL_SUMMARY_SQL = reference_query("panel_summary")

BRAND_ACTIVITY_SQL = reference_query("brand_activity")
UNMATCHED_BRANDS_SQL = reference_query("unmatched_brands")
DROP_IGNORED_BRANDS_SQL = reference_query("drop_ignored_brands")
CLASSIFY_PRIVATE_LABEL_SQL = reference_query("classify_private_label")
SEED_STORE_LOOKUP_BUILD_SQL = reference_query("seed_store_lookup_build")
CONFIRM_PRODUCT_CATEGORIES_SQL = reference_query("confirm_product_categories")
CATEGORY_REVIEW_QUEUE_SQL = reference_query("category_review_queue")
APPLY_CATEGORY_OVERRIDES_SQL = reference_query("apply_category_overrides")
EXPAND_BRAND_ALIASES_SQL = reference_query("expand_brand_aliases")
DIM_BRAND_CATEGORY_SQL = reference_query("dim_brand_category")
CHECK_RELATIONSHIP_SQL = reference_query("check_relationship")
CHECK_ORPHAN_CATEGORIES_SQL = reference_query("check_orphan_categories")
CHECK_FUTURE_DATES_SQL = reference_query("check_future_dates")
CHECK_PENETRATION_BOUNDS_SQL = reference_query("check_penetration_bounds")
CATEGORY_REPORT_SLICE_SQL = reference_query("category_report_slice")
TOP_BRANDS_SQL = reference_query("top_brands")
TOP_STORES_SQL = reference_query("top_stores")
CATEGORY_REPORT_SUMMARY_SQL = reference_query("category_report_summary")
FLAG_PROMOTIONS_SQL = reference_query("flag_promotions")
PROMO_INTELLIGENCE_SQL = reference_query("promo_intelligence")
LINE_VALIDATION_QUARANTINE_SQL = reference_query("line_validation_quarantine")
PANEL_WEIGHTS_SQL = reference_query("panel_weights")
WEIGHTED_CATEGORY_PERFORMANCE_SQL = reference_query("weighted_category_performance")
CHECK_BRAND_MASTER_SQL = reference_query("check_brand_master")
SEED_BRAND_LOOKUP_BUILD_SQL = reference_query("seed_brand_lookup_build")
BRAND_INDEX_BUILD_SQL = reference_query("brand_index_build")
BRAND_TOP_K_SQL = reference_query("brand_top_k")
MATCH_BRANDS_SQL = reference_query("match_brands")
BRAND_REVIEW_QUEUE_SQL = reference_query("brand_review_queue")
BRAND_MATCHING_RUN_SQL = reference_query("brand_matching_run")
RESOLVE_BRANDS_SQL = reference_query("resolve_brands")
DAILY_EXTRACT_LOAD_SQL = reference_query("daily_extract_load")
LOAD_TABLE_APPEND_SQL = reference_query("load_table_append")
CHECK_UNIQUE_SQL = reference_query("check_unique")
CHECK_NOT_NULL_SQL = reference_query("check_not_null")
DATA_QUALITY_REPORT_SQL = reference_query("data_quality_report")
DAILY_WAREHOUSE_BUILD_SQL = reference_query("daily_warehouse_build")
MONTHLY_FULL_REFRESH_SQL = DAILY_WAREHOUSE_BUILD_SQL
PUBLISH_AND_QUERY_SQL = reference_query("publish_and_query")
MONTHLY_CLIENT_DELIVERY_SQL = reference_query("monthly_client_delivery")
BRAND_MASTER_RUN_SQL = reference_query("brand_master_run")


def resolved_ctes(name: str) -> str:
    """CTEs of one model and all before it, with confident brand matches folded in before the fact is built."""
    matching = _ordered_dependencies("match_brands")
    ctes = [f"{n} AS ({MODELS[n].strip()})" for n in matching]
    for n in _ordered_dependencies(name):
        if n in matching:
            continue
        if n == "stg_transactions":
            ctes.append(f"stg_unresolved AS ({MODELS[n].strip()})")
            ctes.append(
                "stg_transactions AS (SELECT s.* REPLACE (coalesce(m.matched_brand, s.normalized_brand) "
                "AS normalized_brand) FROM stg_unresolved s LEFT JOIN (SELECT input_brand, matched_brand "
                "FROM match_brands WHERE is_confident) m ON m.input_brand = s.normalized_brand)"
            )
        else:
            ctes.append(f"{n} AS ({MODELS[n].strip()})")
    return ",\n".join(ctes)


RESOLVED_CATEGORY_PERFORMANCE_SQL = f"WITH {resolved_ctes('category_performance')}\nSELECT * FROM category_performance"
