"""DuckDB reference SQL for the price reports, run against the exported tables."""

from pricetrail.warehouse.duckdb_sql import DAY_PRICES, FACT_ROWS, PRODUCT_READINGS

DAILY_PRICE_CHANGES = f"""
SELECT *, lag(price) OVER days AS old_price, lead(price) OVER days AS next_price,
       lead(dt) OVER days AS next_dt
FROM ({DAY_PRICES})
WINDOW days AS (PARTITION BY product_id ORDER BY dt)
"""

CATEGORY_DAY_PRICES = """
SELECT category, dt::DATE AS dt, product_id, arg_max(price, hour) AS price
FROM silver_listings
WHERE product_id IS NOT NULL AND price > 0 AND dt >= '2020-01-01'
GROUP BY ALL
"""

CATEGORY_WEEKLY_TREND = f"""
SELECT category_id, date_trunc('week', dt)::DATE AS week_start, count(*) AS readings,
       count(DISTINCT product_id) AS products, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, median(price) AS median_price,
       avg(discount_rate) AS avg_discount_rate
FROM ({FACT_ROWS}) WHERE price > 0 GROUP BY ALL
"""

PRICE_CHANGE_RATE_DAILY = f"""
SELECT dt, category, count(*) AS readings, count(price < old_price) AS compared,
       count(*) FILTER (price > old_price) AS rises, count(*) FILTER (price < old_price) AS drops,
       (rises + drops) / nullif(compared, 0) AS change_rate
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY dt, hour) AS old_price
      FROM ({PRODUCT_READINGS}))
GROUP BY dt, category
"""

WEEKDAY_REPRICING = f"""
SELECT category_id, isodow(dt)::INT AS dow, count(DISTINCT dt) AS days,
       count(*) FILTER (price > old_price) AS rises, count(*) FILTER (price < old_price) AS drops
FROM ({FACT_ROWS})
WHERE price <> old_price
GROUP BY ALL
"""

TOP_PRICE_DROPS = f"""
SELECT dt, category,
       row_number() OVER (PARTITION BY dt, category
                          ORDER BY points DESC, old_price - price DESC, product_id)::INT
           AS drop_rank,
       product_id, name, old_price, price, points AS drop_basis_points
FROM (SELECT *, (10000 * (old_price - price)::HUGEINT // old_price)::INT AS points
      FROM ({DAILY_PRICE_CHANGES}) WHERE price < old_price)
QUALIFY drop_rank <= 10
"""

CATEGORY_PRICE_INDEX = f"""
WITH prices AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY dt) AS n
    FROM ({CATEGORY_DAY_PRICES})),
links AS (
    SELECT a.category, a.dt, count(b.price) AS matched, exp(avg(ln(a.price / b.price))) AS link
    FROM prices AS a
    LEFT JOIN prices AS b ON a.category = b.category AND a.product_id = b.product_id
                         AND b.n = a.n - 1
    GROUP BY ALL)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY category ORDER BY dt) AS price_index
FROM links
"""

SELLER_MONTHLY_SCORECARD = f"""
WITH marked AS (
    SELECT *, strftime(dt, '%Y-%m') AS month,
           row_number() OVER (
               PARTITION BY seller_id, month, product_id ORDER BY dt DESC, hour DESC) = 1
           AND rating_average IS NOT NULL AND review_count > 0 AS rates
    FROM ({PRODUCT_READINGS}))
SELECT seller_id, month, count(*) AS readings, count(DISTINCT product_id) AS products,
       median(price) FILTER (price > 0) AS median_price,
       count(*) FILTER (discount_rate > 0) / count(*) AS discounted_share,
       count(*) FILTER (inventory_status = 'available') / count(*) AS available_share,
       count(*) FILTER (is_authentic) / count(*) AS authentic_share,
       sum(rating_average * review_count) FILTER (rates) / sum(review_count) FILTER (rates)
           AS weighted_rating
FROM marked GROUP BY seller_id, month
"""

BRAND_PRICE_POSITION = """
WITH latest AS (
    SELECT *, nullif(lower(trim(brand_name, ' ')), '') AS brand
    FROM silver_listings WHERE product_id IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY category, product_id ORDER BY dt DESC, hour DESC) = 1)
SELECT category, brand, count(*) AS products, count(DISTINCT seller_id) AS sellers,
       median(price) AS median_price, median(price) / any_value(overall) AS relative_price
FROM (SELECT *, median(price) OVER (PARTITION BY category) AS overall FROM latest)
GROUP BY category, brand
"""

PERIOD_SPINES = """
WITH spine AS (
    SELECT grain, ('1 ' || grain)::INTERVAL AS unit,
           unnest(range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-02-01', unit)) AS period_start
    FROM (VALUES ('hour'), ('day'), ('week'), ('month')) AS grains(grain))
SELECT grain, row_number() OVER (PARTITION BY grain ORDER BY period_start)::INT AS period_no,
       period_start, count(time) AS listings
FROM spine
LEFT JOIN (SELECT dt::DATE + to_hours(hour::INT) AS time FROM silver_listings)
       ON time >= period_start AND time < period_start + unit
GROUP BY grain, period_start
"""

PRODUCT_PRICE_PROFILE = f"""
SELECT product_id, count(*) AS priced_days, min(dt) AS first_dt, max(dt) AS last_dt,
       first(price ORDER BY dt) AS first_price, last(price ORDER BY dt) AS last_price,
       min(price) AS min_price, max(price) AS max_price, median(price) AS median_price,
       first(dt ORDER BY price, dt DESC) AS lowest_on,
       count(*) FILTER (price <> old_price) AS price_changes,
       sqrt(avg(ln(price / old_price) ** 2)) AS volatility
FROM ({DAILY_PRICE_CHANGES}) GROUP BY product_id
"""

DAILY_PRICE_FILL = f"""
SELECT product_id, observed_dt + age_days AS dt, price, observed_dt, age_days
FROM (SELECT product_id, price, dt AS observed_dt, next_dt, unnest(range(8))::INT AS age_days
      FROM ({DAILY_PRICE_CHANGES}))
WHERE (next_dt IS NULL OR dt < next_dt) AND dt <= (SELECT max(l.dt)::DATE FROM silver_listings AS l)
"""

PRICE_OUTLIERS = f"""
SELECT product_id, dt, hour, price, median_price,
       IF(price >= 5 * median_price, 'high', 'low') AS direction
FROM (SELECT *, median(price) OVER (PARTITION BY product_id) AS median_price
      FROM ({PRODUCT_READINGS}) WHERE price > 0
      QUALIFY count(*) OVER (PARTITION BY product_id) >= 5)
WHERE price >= 5 * median_price OR 5 * price::HUGEINT <= median_price
"""

PROMOTION_EPISODES = f"""
SELECT product_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS observed_days,
       max(discount_rate) AS max_discount_rate, min(price) AS min_price,
       first(old_price ORDER BY dt) AS price_before, last(next_price ORDER BY dt) AS price_after
FROM (SELECT *, sum((coalesce(discount_rate, 0) < 20)::INT)
                    OVER (PARTITION BY product_id ORDER BY dt) AS breaks
      FROM ({DAILY_PRICE_CHANGES}))
WHERE discount_rate >= 20
GROUP BY product_id, breaks
"""

INFLATED_DISCOUNTS = f"""
WITH prices AS ({DAY_PRICES})
SELECT a.product_id, a.dt, a.seller_id, a.price, a.list_price,
       arg_max(b.list_price, b.dt) AS prior_list_price, min(b.price) AS prior_low
FROM prices AS a JOIN prices AS b ON a.product_id = b.product_id AND a.dt - b.dt BETWEEN 1 AND 30
GROUP BY a.product_id, a.dt, a.seller_id, a.price, a.list_price
HAVING prior_list_price > 0 AND a.list_price > prior_list_price AND a.list_price > a.price
   AND a.price >= prior_low
"""

STOCKOUT_SPELLS = f"""
WITH timed AS (
    SELECT *, dt + to_hours(hour) AS time,
           min(IF(price > 0, time, NULL)) OVER (PARTITION BY product_id ORDER BY time DESC)
               AS restocked_at
    FROM ({PRODUCT_READINGS}))
SELECT product_id, min(time) AS started_at, max(time) AS last_out_at, restocked_at,
       count(*) AS readings, date_diff('hour', min(time), restocked_at) AS hours_out
FROM timed WHERE price = 0 AND inventory_status <> 'available'
GROUP BY product_id, restocked_at
"""

WEEKLY_SALES_ESTIMATE = f"""
SELECT product_id, date_trunc('week', dt)::DATE AS week_start, count(*) AS step_count,
       count(*) FILTER (rise < 0) AS counter_resets, sum(greatest(rise, 0))::BIGINT AS units,
       sum(IF(price > 0, greatest(rise, 0) * price, 0))::BIGINT AS revenue
FROM (SELECT *, quantity_sold - lag(quantity_sold)
                    OVER (PARTITION BY product_id ORDER BY dt, hour) AS rise
      FROM ({PRODUCT_READINGS}) WHERE quantity_sold IS NOT NULL)
WHERE rise IS NOT NULL
GROUP BY ALL
"""

SALE_EVENT_IMPACT = f"""
SELECT sale_id, category, count(*) AS products, count(*) FILTER (lowest < earlier) AS cheaper,
       count(*) FILTER (lowest > earlier) AS dearer,
       avg((earlier - lowest) / earlier) FILTER (lowest < earlier) AS avg_cut,
       count(*) FILTER (lowest < earlier AND later >= earlier) AS restored
FROM (
    SELECT sale_id, min(price) FILTER (dt BETWEEN first_day AND last_day) AS lowest,
           last(price ORDER BY dt) FILTER (dt < first_day) AS earlier,
           last(category ORDER BY dt) FILTER (dt < first_day) AS category,
           first(price ORDER BY dt) FILTER (dt > last_day) AS later
    FROM ({DAY_PRICES}) JOIN sale_calendar ON dt BETWEEN first_day - 7 AND last_day + 7
    GROUP BY sale_id, product_id)
WHERE lowest IS NOT NULL AND earlier IS NOT NULL
GROUP BY ALL
"""
