"""DuckDB SQL stating what the staging, star and mart jobs return.

Each constant runs over the raw tables registered as views under their own
names (customers, order_headers, ...) and is used by the tests to check the
Spark jobs independently.  Only jobs whose result is fully determined have one.
"""

# Staged and intermediate tables, shared by every statement below.
STAGED_TABLES = r"""
WITH stg_customers AS (
    SELECT customer_id, customer_unique_id,
           CASE WHEN regexp_full_match(customer_zip_code_prefix, '[0-9]+')
                THEN TRY_CAST(customer_zip_code_prefix AS BIGINT) END AS zip_code_prefix,
           customer_city AS city, customer_state AS province
    FROM customers),
stg_sellers AS (
    SELECT seller_id,
           CASE WHEN regexp_full_match(seller_zip_code_prefix, '[0-9]+')
                THEN TRY_CAST(seller_zip_code_prefix AS BIGINT) END AS zip_code_prefix,
           seller_city AS city, seller_state AS province
    FROM sellers),
geo_typed AS (
    SELECT CASE WHEN regexp_full_match(geolocation_zip_code_prefix, '[0-9]+')
                THEN TRY_CAST(geolocation_zip_code_prefix AS BIGINT) END AS zip_code_prefix,
           CAST(geolocation_lat AS DOUBLE) AS latitude, CAST(geolocation_lng AS DOUBLE) AS longitude,
           geolocation_city AS city, geolocation_state AS province
    FROM geolocation),
stg_geolocation AS (
    SELECT zip_code_prefix, latitude, longitude,
           min(coalesce(city, '')) AS city_key, count(*) AS n
    FROM geo_typed GROUP BY ALL),
stg_orders AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM order_headers),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id,
           CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
           CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
    FROM order_items),
stg_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
           CAST(payment_value AS DECIMAL(18,2)) AS payment_value
    FROM order_payments),
stg_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS DOUBLE) AS review_score,
           review_creation_date, commented
    FROM order_reviews),
stg_products AS (
    SELECT product_id, product_category_name,
           product_name_lenght AS product_name_length,
           product_description_lenght AS product_description_length, product_photos_qty,
           CAST(product_weight_g AS DOUBLE) AS product_weight_g,
           CAST(product_length_cm AS DOUBLE) AS product_length_cm,
           CAST(product_height_cm AS DOUBLE) AS product_height_cm,
           CAST(product_width_cm AS DOUBLE) AS product_width_cm
    FROM products),
centroids AS (
    SELECT zip_code_prefix, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM (SELECT DISTINCT zip_code_prefix, latitude, longitude FROM geo_typed)
    WHERE latitude > -30 AND latitude < 10 AND longitude > -80 AND longitude < -30
    GROUP BY zip_code_prefix),
item_totals AS (
    SELECT order_id, CAST(sum(price) AS DECIMAL(18,2)) AS total_price,
           CAST(sum(freight_value) AS DECIMAL(18,2)) AS total_freight_value
    FROM stg_items GROUP BY order_id),
payment_totals AS (
    SELECT order_id,
           CAST(round(avg(payment_sequential)) AS DOUBLE) AS payment_sequential,
           string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_type,
           CAST(round(avg(payment_installments)) AS DOUBLE) AS payment_installments,
           CAST(sum(payment_value) AS DECIMAL(18,2)) AS payment_value
    FROM stg_payments GROUP BY order_id),
cleansed AS (
    SELECT o.* FROM stg_orders o
    WHERE NOT (coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced'), false)
               AND o.order_id NOT IN (SELECT order_id FROM stg_payments WHERE order_id IS NOT NULL))),
fact AS (
    SELECT c.*, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
    FROM cleansed c LEFT JOIN payment_totals p USING (order_id)),
finalized AS (
    SELECT cu.customer_unique_id, c.order_id, c.order_purchase_timestamp, p.payment_value
    FROM cleansed c JOIN stg_customers cu ON c.customer_id = cu.customer_id
    LEFT JOIN payment_totals p ON c.order_id = p.order_id
    WHERE c.order_status IN ('delivered', 'shipped', 'invoiced')),
delivered_rows AS (
    SELECT i.order_id, i.order_item_id, i.seller_id, f.customer_id,
           CAST(trunc(epoch_us(f.order_delivered_customer_date - f.order_purchase_timestamp) / 86400000000.0) AS BIGINT) AS actual_delivery_days,
           CAST(trunc(epoch_us(f.order_delivered_carrier_date - f.order_purchase_timestamp) / 86400000000.0) AS BIGINT) AS fulfillment_days,
           CAST(trunc(epoch_us(f.order_delivered_customer_date - f.order_estimated_delivery_date) / 86400000000.0) AS BIGINT) AS delay_vs_estimate,
           coalesce(f.order_delivered_customer_date <= f.order_estimated_delivery_date, false) AS on_time_flag,
           f.order_purchase_timestamp
    FROM stg_items i JOIN fact f ON i.order_id = f.order_id
    WHERE f.order_status = 'delivered' AND f.order_delivered_customer_date IS NOT NULL)
"""

STAGED_ORDERS_SQL = STAGED_TABLES + "SELECT * FROM stg_orders"
STAGED_CUSTOMERS_SQL = STAGED_TABLES + "SELECT * FROM stg_customers"
STAGED_SELLERS_SQL = STAGED_TABLES + "SELECT * FROM stg_sellers"
STAGED_ITEMS_SQL = STAGED_TABLES + "SELECT * FROM stg_items"
STAGED_PAYMENTS_SQL = STAGED_TABLES + "SELECT * FROM stg_payments"
STAGED_REVIEWS_SQL = STAGED_TABLES + "SELECT * FROM stg_reviews"
STAGED_PRODUCTS_SQL = STAGED_TABLES + "SELECT * FROM stg_products"
DISTINCT_POINTS_SQL = STAGED_TABLES + "SELECT zip_code_prefix, latitude, longitude FROM stg_geolocation"
ZIP_CENTROID_POSITIONS_SQL = STAGED_TABLES + "SELECT * FROM centroids"
ORDER_ITEM_TOTALS_SQL = STAGED_TABLES + "SELECT * FROM item_totals"
ORDER_PAYMENT_TOTALS_SQL = STAGED_TABLES + "SELECT * FROM payment_totals"
CLEANSED_ORDERS_SQL = STAGED_TABLES + "SELECT * FROM cleansed"
FINALIZED_CUSTOMER_ORDERS_SQL = STAGED_TABLES + "SELECT * FROM finalized"
FACT_ORDERS_SQL = STAGED_TABLES + "SELECT * FROM fact"

CUSTOMER_POSITIONS_SQL = STAGED_TABLES + """
SELECT cu.customer_id, cu.customer_unique_id, cu.zip_code_prefix, cu.city, cu.province,
       c.latitude, c.longitude
FROM stg_customers cu LEFT JOIN centroids c ON cu.zip_code_prefix = c.zip_code_prefix"""

PAYMENT_DIFFERENCES_SQL = STAGED_TABLES + """
SELECT o.order_id, p.payment_installments, CAST(1 AS BIGINT) AS total_mismatches,
       CAST(round(p.payment_value - (t.total_price + t.total_freight_value), 2) AS DECIMAL(18,2)) AS diff,
       CAST(1 AS BIGINT) AS orders_with_diff
FROM stg_orders o JOIN payment_totals p ON o.order_id = p.order_id
JOIN item_totals t ON o.order_id = t.order_id
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced')"""

DELIVERY_PERFORMANCE_SQL = STAGED_TABLES + """
SELECT order_id, order_item_id, seller_id, customer_id, actual_delivery_days, fulfillment_days,
       delay_vs_estimate, on_time_flag
FROM delivered_rows"""

DAILY_COMPLETED_ORDERS_SQL = STAGED_TABLES + """
SELECT CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       count(DISTINCT order_id) AS total_daily_orders,
       CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_daily_revenue
FROM fact WHERE order_status IN ('delivered', 'shipped') GROUP BY 1"""

DAILY_CANCELED_ORDERS_SQL = STAGED_TABLES + """
SELECT CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       count(DISTINCT order_id) AS total_daily_orders,
       CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_daily_revenue
FROM fact WHERE order_status = 'canceled' GROUP BY 1"""

DAILY_DELIVERY_DURATION_SQL = STAGED_TABLES + """
SELECT CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       round(avg(actual_delivery_days), 2) AS days_to_delivery
FROM delivered_rows GROUP BY 1"""

# Mart fragments: each extends STAGED_TABLES with more named results.
PRODUCT_MART = """
, order_scores AS (SELECT order_id, avg(review_score) AS s FROM stg_reviews GROUP BY order_id),
delivered_days AS (
    SELECT order_id,
           CAST(trunc(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0) AS BIGINT) AS days
    FROM fact WHERE order_status = 'delivered'),
sold AS (
    SELECT i.product_id, count(DISTINCT i.order_id) AS total_orders, count(*) AS total_items_sold,
           CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_revenue,
           round(avg(CASE WHEN d.order_id IS NOT NULL THEN s.s END), 2) AS avg_review_score,
           round(avg(d.days), 2) AS avg_delivery_days
    FROM stg_items i LEFT JOIN delivered_days d ON i.order_id = d.order_id
    LEFT JOIN order_scores s ON i.order_id = s.order_id
    GROUP BY i.product_id),
product_perf AS (
    SELECT p.product_id, p.product_category_name, coalesce(s.total_orders, 0) AS total_orders,
           coalesce(s.total_items_sold, 0) AS total_items_sold, s.total_revenue, s.avg_review_score,
           s.avg_delivery_days
    FROM stg_products p LEFT JOIN sold s ON p.product_id = s.product_id)
"""

SELLER_MART = """
, delivered_dates AS (
    SELECT order_id,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days
    FROM fact WHERE order_status = 'delivered'),
pairs AS (
    SELECT i.seller_id, i.order_id, d.days, count(*) AS items, sum(i.price + i.freight_value) AS rev
    FROM stg_items i JOIN delivered_dates d ON i.order_id = d.order_id GROUP BY ALL),
scores AS (SELECT DISTINCT order_id, review_score FROM stg_reviews),
combos AS (SELECT p.*, s.review_score FROM pairs p LEFT JOIN scores s ON p.order_id = s.order_id),
seller_perf AS (
    SELECT seller_id, count(DISTINCT order_id) AS total_orders, CAST(sum(items) AS BIGINT) AS total_items_sold,
           CAST(sum(rev) AS DECIMAL(18,2)) AS total_revenue, avg(days) AS avg_delivery_days,
           avg(DISTINCT review_score) AS avg_review_score
    FROM combos GROUP BY seller_id)
"""

CATEGORY_MART = """
, category_perf AS (
    SELECT p.product_category_name, count(DISTINCT i.order_id) AS total_orders,
           count(i.order_id) AS total_items_sold,
           CAST(coalesce(sum(i.price + i.freight_value), 0) AS DECIMAL(18,2)) AS total_revenue
    FROM stg_products p LEFT JOIN stg_items i ON p.product_id = i.product_id
    GROUP BY p.product_category_name)
"""

REGION_MART = """
, region_perf AS (
    SELECT cu.province, avg(c.latitude) AS latitude, avg(c.longitude) AS longitude,
           count(DISTINCT cu.customer_unique_id) AS total_customers,
           count(DISTINCT f.order_id) AS total_orders,
           CAST(sum(f.payment_value) AS DECIMAL(18,2)) AS total_spending
    FROM stg_customers cu LEFT JOIN centroids c ON cu.zip_code_prefix = c.zip_code_prefix
    JOIN fact f ON f.customer_id = cu.customer_id
    WHERE cu.province IS NOT NULL AND f.order_status = 'delivered'
    GROUP BY cu.province)
"""

BUSINESS_MART = """
, d AS (SELECT * FROM fact WHERE order_status = 'delivered'),
people AS (SELECT count(DISTINCT cu.customer_unique_id) AS total_customers
           FROM d JOIN stg_customers cu ON d.customer_id = cu.customer_id),
sold_items AS (SELECT count(DISTINCT seller_id) AS total_sellers, count(*) AS total_items_ordered
               FROM stg_items WHERE order_id IN (SELECT order_id FROM d)),
money AS (SELECT count(*) AS total_orders, CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_revenue,
                 CAST(avg(payment_value) AS DOUBLE) AS avg_order_value FROM d),
business AS (
    SELECT total_customers, total_sellers, total_orders, total_items_ordered, total_revenue, avg_order_value,
           CASE WHEN total_orders = 0 THEN 0.0 ELSE total_items_ordered / total_orders END AS avg_basket_size
    FROM people, sold_items, money)
"""

MONTHLY_MART = """
, dm AS (SELECT order_id, customer_id, payment_value,
                CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS month
         FROM fact WHERE order_status = 'delivered'),
per_order AS (SELECT order_id, count(*) AS n FROM stg_items GROUP BY order_id),
month_totals AS (
    SELECT month, count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
           CAST(sum(n) AS BIGINT) AS total_items_ordered,
           CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_revenue
    FROM dm JOIN per_order USING (order_id) GROUP BY month),
month_sellers AS (
    SELECT dm.month, count(DISTINCT i.seller_id) AS total_sellers
    FROM stg_items i JOIN dm ON i.order_id = dm.order_id GROUP BY dm.month),
monthly AS (
    SELECT t.month, t.total_orders, t.total_customers, s.total_sellers, t.total_items_ordered,
           t.total_revenue, CAST(round(t.total_revenue / t.total_orders, 2) AS DOUBLE) AS avg_order_value,
           round(t.total_items_ordered / t.total_orders, 2) AS avg_basket_size
    FROM month_totals t LEFT JOIN month_sellers s ON t.month IS NOT DISTINCT FROM s.month),
growth AS (
    SELECT month, CAST(year(month) AS BIGINT) AS year, total_orders, total_customers, total_sellers,
           total_items_ordered, CAST(total_revenue AS DOUBLE) AS total_revenue, avg_order_value, avg_basket_size,
           CAST(total_revenue - lag(total_revenue) OVER w AS DOUBLE) AS revenue_mom_change,
           CAST(total_revenue - lag(total_revenue) OVER w AS DOUBLE)
               / nullif(CAST(lag(total_revenue) OVER w AS DOUBLE), 0) * 100 AS revenue_mom_pct,
           total_orders - lag(total_orders) OVER w AS orders_mom_change,
           CAST(total_orders - lag(total_orders) OVER w AS DOUBLE)
               / nullif(lag(total_orders) OVER w, 0) * 100 AS orders_mom_pct,
           total_customers - lag(total_customers) OVER w AS customers_mom_change,
           CAST(total_customers - lag(total_customers) OVER w AS DOUBLE)
               / nullif(lag(total_customers) OVER w, 0) * 100 AS customers_mom_pct
    FROM monthly WINDOW w AS (ORDER BY month))
"""

COHORT_MART = """
, w AS (SELECT customer_unique_id, payment_value,
               CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS order_period
        FROM finalized
        WHERE CAST(order_purchase_timestamp AS DATE) BETWEEN DATE '2017-11-01' AND DATE '2018-11-01'),
firsts AS (SELECT customer_unique_id, min(order_period) AS cohort_period FROM w GROUP BY 1),
person_period AS (SELECT w.customer_unique_id, f.cohort_period, w.order_period, sum(w.payment_value) AS spent
                  FROM w JOIN firsts f USING (customer_unique_id) GROUP BY ALL),
cells AS (SELECT cohort_period, order_period, count(*) AS active_customers,
                 CAST(sum(spent) AS DECIMAL(18,2)) AS total_spent FROM person_period GROUP BY ALL),
sizes AS (SELECT cohort_period, active_customers AS customers_in_cohort FROM cells
          WHERE cohort_period = order_period),
detail AS (
    SELECT c.cohort_period, c.order_period, s.customers_in_cohort, c.active_customers,
           round(c.active_customers / s.customers_in_cohort, 4) AS retention_rate, c.total_spent,
           CAST(date_diff('month', c.cohort_period, c.order_period) AS BIGINT) AS period_index,
           false AS is_weighted_average
    FROM cells c JOIN sizes s USING (cohort_period)),
weighted AS (
    SELECT NULL::DATE AS cohort_period, NULL::DATE AS order_period,
           sum(customers_in_cohort) AS customers_in_cohort, sum(active_customers) AS active_customers,
           round(sum(active_customers) / sum(customers_in_cohort), 4) AS retention_rate,
           CAST(round(sum(total_spent), 2) AS DECIMAL(18,2)) AS total_spent, period_index,
           true AS is_weighted_average
    FROM detail GROUP BY period_index)
"""

RFM_PEOPLE = """
, rfm_people AS (
    SELECT customer_unique_id, count(*) AS total_orders, sum(payment_value) AS total_spent,
           date_diff('day', max(CAST(order_purchase_timestamp AS DATE)), DATE '2018-11-01') AS recency_days
    FROM finalized
    WHERE CAST(order_purchase_timestamp AS DATE) BETWEEN DATE '2017-11-01' AND DATE '2018-11-01'
    GROUP BY customer_unique_id),
rfm_scored AS (
    SELECT *, 6 - ntile(5) OVER (ORDER BY recency_days DESC) AS r_score,
           ntile(5) OVER (ORDER BY total_spent ASC NULLS FIRST) AS m_score,
           CASE WHEN total_orders = 1 THEN 1 WHEN total_orders = 2 THEN 3 WHEN total_orders <= 5 THEN 4 ELSE 5 END AS f_score
    FROM rfm_people)
"""

PRODUCT_PERFORMANCE_SQL = STAGED_TABLES + PRODUCT_MART + "SELECT * FROM product_perf"
SELLER_PERFORMANCE_SQL = STAGED_TABLES + SELLER_MART + "SELECT * FROM seller_perf"
CATEGORY_PERFORMANCE_SQL = STAGED_TABLES + CATEGORY_MART + "SELECT * FROM category_perf"
REGION_PERFORMANCE_SQL = STAGED_TABLES + REGION_MART + "SELECT * FROM region_perf"
BUSINESS_METRICS_SQL = STAGED_TABLES + BUSINESS_MART + "SELECT * FROM business"
MONTHLY_METRICS_SQL = STAGED_TABLES + MONTHLY_MART + "SELECT * FROM monthly"
CUSTOMER_COHORTS_MONTHLY_SQL = STAGED_TABLES + COHORT_MART + \
    "SELECT * FROM detail UNION ALL SELECT * FROM weighted"

# Report sections.
COHORT_SUMMARY_SQL = STAGED_TABLES + COHORT_MART + """
SELECT CAST(count(DISTINCT cohort_period) AS BIGINT) AS total_cohorts,
       CAST(coalesce((SELECT sum(m) FROM (SELECT max(customers_in_cohort) AS m FROM detail GROUP BY cohort_period)), 0) AS BIGINT) AS total_customers,
       coalesce(CAST(round(sum(total_spent), 2) AS DOUBLE), 0.0) AS total_revenue,
       strftime(min(cohort_period), '%Y-%m') AS analysis_period_start,
       strftime(max(order_period), '%Y-%m') AS analysis_period_end
FROM detail"""

RETENTION_CURVE_SQL = STAGED_TABLES + COHORT_MART + """
SELECT period_index, customers_in_cohort, active_customers, round(retention_rate * 100, 2) AS retention_rate,
       CAST(total_spent AS DOUBLE) AS total_spent
FROM weighted"""

RFM_SUMMARY_SQL = STAGED_TABLES + RFM_PEOPLE + """
SELECT count(*) AS total_customers, CAST(round(sum(total_spent), 2) AS DOUBLE) AS total_revenue,
       round(CAST(avg(total_spent) AS DOUBLE), 2) AS avg_customer_value,
       round(avg(total_orders), 2) AS avg_orders_per_customer, round(avg(recency_days), 2) AS avg_recency_days
FROM rfm_people"""

RFM_SCORE_DISTRIBUTION_SQL = STAGED_TABLES + RFM_PEOPLE + """
SELECT 'Recency' AS score_type, round(avg(r_score), 2) AS avg_score,
       CAST(floor(quantile_cont(r_score, 0.5)) AS BIGINT) AS median_score, round(avg(recency_days), 2) AS metric_avg
FROM rfm_scored
UNION ALL
SELECT 'Frequency', round(avg(f_score), 2), CAST(floor(quantile_cont(f_score, 0.5)) AS BIGINT),
       round(avg(total_orders), 2) FROM rfm_scored
UNION ALL
SELECT 'Monetary', round(avg(m_score), 2), CAST(floor(quantile_cont(m_score, 0.5)) AS BIGINT),
       round(CAST(avg(total_spent) AS DOUBLE), 2) FROM rfm_scored"""

PRODUCT_SUMMARY_SQL = STAGED_TABLES + PRODUCT_MART + """
SELECT count(*) AS total_products, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(total_items_sold) AS BIGINT) AS total_items_sold, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       round(avg(avg_review_score), 2) AS avg_review_score, round(avg(avg_delivery_days), 2) AS avg_delivery_days
FROM product_perf"""

CATEGORY_SUMMARY_SQL = STAGED_TABLES + CATEGORY_MART + """
SELECT count(*) AS total_categories, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(total_items_sold) AS BIGINT) AS total_items_sold
FROM category_perf"""

SELLER_SUMMARY_SQL = STAGED_TABLES + SELLER_MART + """
SELECT count(*) AS total_sellers, count(avg_review_score) AS sellers_with_reviews,
       count(*) - count(avg_review_score) AS sellers_without_reviews,
       CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(total_items_sold) AS BIGINT) AS total_items_sold,
       CAST(round(sum(total_revenue), 2) AS DOUBLE) AS total_revenue,
       round(avg(avg_delivery_days), 1) AS avg_delivery_days,
       coalesce(round(avg(avg_review_score), 2), 0.0) AS avg_review_score
FROM seller_perf"""


def _concentration_sql(mart: str, table: str, value: str, key: str, threshold: int, top: int) -> str:
    return STAGED_TABLES + mart + f"""
, ranked AS (
    SELECT {value} AS v,
           sum(coalesce({value}, 0)) OVER (ORDER BY {value} IS NULL, coalesce({value}, 0) DESC, {key}
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           row_number() OVER (ORDER BY {value} IS NULL, coalesce({value}, 0) DESC, {key}) AS pos
    FROM {table}),
totals AS (SELECT sum(coalesce(v, 0)) AS total, count(*) AS n FROM ranked)
SELECT CAST(count(*) FILTER (WHERE v IS NOT NULL AND running * 100 <= total * {threshold}) AS BIGINT)
           AS items_within_threshold,
       coalesce(round(count(*) FILTER (WHERE v IS NOT NULL AND running * 100 <= total * {threshold}) * 100.0
                      / nullif(any_value(n), 0), 2), 0.0) AS pct_of_items,
       round(CAST(coalesce(sum(v) FILTER (WHERE v IS NOT NULL AND running * 100 <= total * {threshold}), 0) AS DOUBLE), 2)
           AS revenue_within_threshold,
       coalesce(round(CAST(sum(coalesce(v, 0)) FILTER (WHERE pos <= {top}) AS DOUBLE) * 100
                      / nullif(CAST(any_value(total) AS DOUBLE), 0), 2), 0.0) AS top_share_pct
FROM ranked, totals"""


CATEGORY_CONCENTRATION_SQL = _concentration_sql(CATEGORY_MART, "category_perf", "total_revenue",
                                                "product_category_name NULLS FIRST", 80, 5)
SELLER_CONCENTRATION_SQL = _concentration_sql(SELLER_MART, "seller_perf", "total_revenue", "seller_id", 80, 10)
REGION_CONCENTRATION_SQL = _concentration_sql(REGION_MART, "region_perf", "total_spending", "province", 80, 5)


def _bracket_sql(source: str, value: str, brackets: list[tuple[int, str, str]], share_places: int,
                 count_name: str = "count") -> str:
    cases = ", ".join(f"count(*) FILTER (WHERE {cond}) AS b{order}" for order, _, cond in brackets)
    rows = " UNION ALL ".join(
        f"SELECT {order}::BIGINT AS bracket_order, '{label}' AS bracket, b{order}::BIGINT AS {count_name}, "
        f"coalesce(round(b{order} * 100.0 / nullif(n, 0), {share_places}), 0.0) AS percentage FROM c"
        for order, label, _ in brackets)
    return f", c AS (SELECT count(*) AS n, {cases} FROM {source}) {rows}"


DELIVERY_ROWS = "(SELECT * FROM delivered_rows WHERE fulfillment_days IS NOT NULL)"

DELIVERY_TIME_DISTRIBUTION_SQL = STAGED_TABLES + _bracket_sql(DELIVERY_ROWS, "actual_delivery_days", [
    (1, "0-7 days", "actual_delivery_days > 0 AND actual_delivery_days <= 7"),
    (2, "8-14 days", "actual_delivery_days > 7 AND actual_delivery_days <= 14"),
    (3, "15-21 days", "actual_delivery_days > 14 AND actual_delivery_days <= 21"),
    (4, "22-30 days", "actual_delivery_days > 21 AND actual_delivery_days <= 30"),
    (5, "30+ days", "actual_delivery_days > 30")], 2)

FULFILLMENT_DISTRIBUTION_SQL = STAGED_TABLES + _bracket_sql(DELIVERY_ROWS, "fulfillment_days", [
    (1, "Same day", "fulfillment_days > 0 AND fulfillment_days <= 1"),
    (2, "2-3 days", "fulfillment_days > 1 AND fulfillment_days <= 3"),
    (3, "4-7 days", "fulfillment_days > 3 AND fulfillment_days <= 7"),
    (4, "7+ days", "fulfillment_days > 7")], 2)

SELLER_REVIEW_DISTRIBUTION_SQL = STAGED_TABLES + SELLER_MART + _bracket_sql(
    "(SELECT * FROM seller_perf WHERE avg_review_score IS NOT NULL)", "avg_review_score", [
        (1, "Poor (0-2)", "avg_review_score >= 0 AND avg_review_score <= 2"),
        (2, "Fair (2-3)", "avg_review_score > 2 AND avg_review_score <= 3"),
        (3, "Good (3-4)", "avg_review_score > 3 AND avg_review_score <= 4"),
        (4, "Very Good (4-4.5)", "avg_review_score > 4 AND avg_review_score <= 4.5"),
        (5, "Excellent (4.5-5)", "avg_review_score > 4.5 AND avg_review_score <= 5")], 1, "sellers")

DELIVERY_SUMMARY_SQL = STAGED_TABLES + f"""
SELECT count(*) AS total_orders, count(*) FILTER (WHERE on_time_flag) AS on_time_orders,
       count(*) FILTER (WHERE NOT on_time_flag) AS late_orders,
       coalesce(round(count(*) FILTER (WHERE on_time_flag) * 100.0 / nullif(count(*), 0), 2), 0.0) AS on_time_rate,
       coalesce(round(count(*) FILTER (WHERE NOT on_time_flag) * 100.0 / nullif(count(*), 0), 2), 0.0) AS late_rate,
       round(avg(actual_delivery_days), 2) AS avg_delivery_days, round(avg(fulfillment_days), 2) AS avg_fulfillment_days,
       round(avg(delay_vs_estimate), 2) AS avg_delay_days
FROM {DELIVERY_ROWS}"""

REGION_SUMMARY_SQL = STAGED_TABLES + REGION_MART + """
SELECT count(*) AS total_provinces, CAST(coalesce(sum(total_customers), 0) AS BIGINT) AS total_customers,
       CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders,
       coalesce(CAST(round(sum(total_spending), 2) AS DOUBLE), 0.0) AS total_spending,
       coalesce(round(CAST(sum(total_spending) AS DOUBLE) / nullif(sum(total_customers), 0), 2), 0.0) AS avg_spending_per_customer,
       coalesce(round(CAST(sum(total_spending) AS DOUBLE) / nullif(sum(total_orders), 0), 2), 0.0) AS avg_spending_per_order,
       0::BIGINT AS excluded_orders, 0::BIGINT AS excluded_customers, 0.0 AS excluded_spending
FROM region_perf"""

BUSINESS_KPIS_SQL = STAGED_TABLES + BUSINESS_MART + """
SELECT total_customers, total_sellers, total_orders, total_items_ordered,
       CAST(round(total_revenue, 2) AS DOUBLE) AS total_revenue, round(avg_order_value, 2) AS avg_order_value,
       round(avg_basket_size, 2) AS avg_basket_size,
       round(CAST(total_revenue AS DOUBLE) / nullif(total_customers, 0), 2) AS revenue_per_customer,
       round(total_orders / nullif(total_customers, 0), 2) AS orders_per_customer,
       round(CAST(total_revenue AS DOUBLE) / nullif(total_sellers, 0), 2) AS revenue_per_seller,
       round(total_orders / nullif(total_sellers, 0), 2) AS orders_per_seller
FROM business"""

MONTHLY_GROWTH_SQL = STAGED_TABLES + MONTHLY_MART + "SELECT * FROM growth"

MONTHLY_SUMMARY_SQL = STAGED_TABLES + MONTHLY_MART + """
SELECT strftime(min(month), '%Y-%m') AS period_start, strftime(max(month), '%Y-%m') AS period_end,
       count(*) AS total_months, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders,
       round(CAST(sum(total_revenue) AS DOUBLE) / count(*), 2) AS avg_monthly_revenue,
       CAST(round(sum(total_orders) / count(*)) AS BIGINT) AS avg_monthly_orders
FROM monthly HAVING count(*) > 0"""

TRAILING_MONTHS_SUMMARY_SQL = STAGED_TABLES + MONTHLY_MART + """
, latest AS (SELECT * FROM growth ORDER BY month DESC LIMIT 12)
SELECT round(sum(total_revenue) / 12, 2) AS avg_revenue, CAST(round(sum(total_orders) / 12) AS BIGINT) AS avg_orders,
       strftime(arg_min(month, (-revenue_mom_pct, month)) FILTER (WHERE revenue_mom_pct IS NOT NULL), '%Y-%m') AS highest_growth_month,
       max(revenue_mom_pct) AS highest_growth_pct,
       strftime(arg_min(month, (revenue_mom_pct, month)) FILTER (WHERE revenue_mom_pct IS NOT NULL), '%Y-%m') AS lowest_growth_month,
       min(revenue_mom_pct) AS lowest_growth_pct
FROM latest HAVING count(*) >= 12"""

# Anomaly checks.
DAILY_SERIES = """
, daily_completed AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS d, count(DISTINCT order_id) AS orders,
           sum(payment_value) AS revenue
    FROM fact WHERE order_status IN ('delivered', 'shipped') GROUP BY 1),
daily_canceled AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS d, count(DISTINCT order_id) AS orders,
           sum(payment_value) AS revenue
    FROM fact WHERE order_status = 'canceled' GROUP BY 1),
daily_duration AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS d, round(avg(actual_delivery_days), 2) AS v
    FROM delivered_rows GROUP BY 1)
"""


def _iqr_points(source: str, measure: str, name: str) -> str:
    return f"""
, {name}_points AS (
    SELECT 'Daily' AS frequency, strftime(d, '%Y-%m-%d') AS index_id, CAST(sum({measure}) AS DOUBLE) AS value
    FROM {source} WHERE d IS NOT NULL GROUP BY d HAVING sum({measure}) > 0
    UNION ALL
    SELECT 'Weekly', strftime(d + CAST(7 - isodow(d) AS INTEGER), '%Y-W%W'), CAST(sum({measure}) AS DOUBLE)
    FROM {source} WHERE d IS NOT NULL GROUP BY d + CAST(7 - isodow(d) AS INTEGER) HAVING sum({measure}) > 0),
{name}_limits AS (
    SELECT frequency, count(*) AS total_points, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM {name}_points GROUP BY frequency),
{name}_fences AS (
    SELECT frequency, total_points, q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit
    FROM {name}_limits),
{name}_anomalies AS (
    SELECT p.frequency, p.index_id, p.value,
           CASE WHEN p.value > f.upper_limit THEN 'Peak (High)' ELSE 'Valley (Low)' END AS type,
           CASE WHEN p.value > f.upper_limit THEN 'Breached Upper IQR Limit' ELSE 'Breached Lower IQR Limit' END
               AS method_details
    FROM {name}_points p JOIN {name}_fences f USING (frequency)
    WHERE p.value > f.upper_limit OR p.value < f.lower_limit)
"""


DURATION_POINTS = """
, duration_points AS (SELECT d, v FROM daily_duration WHERE v IS NOT NULL),
duration_stats AS (SELECT count(*) AS total_points, avg(v) AS m, stddev_samp(v) AS s FROM duration_points),
duration_anomalies AS (
    SELECT 'N/A' AS frequency, strftime(d, '%Y-%m-%d') AS index_id, v AS value,
           CASE WHEN (v - m) / s > 0 THEN 'Peak (High)' ELSE 'Valley (Low)' END AS type,
           'Z-Score: ' || printf('%.2f', (v - m) / s) AS method_details, (v - m) / s AS z_score
    FROM duration_points, duration_stats WHERE s > 0 AND abs((v - m) / s) > 3)
"""

ANOMALY_SERIES = (STAGED_TABLES + DAILY_SERIES + _iqr_points("daily_completed", "revenue", "sales")
                  + _iqr_points("daily_completed", "orders", "volume")
                  + _iqr_points("daily_canceled", "orders", "cancel") + DURATION_POINTS)

SALES_ANOMALIES_SQL = ANOMALY_SERIES + "SELECT * FROM sales_anomalies"
ORDER_VOLUME_ANOMALIES_SQL = ANOMALY_SERIES + "SELECT * FROM volume_anomalies"
CANCELLATION_ANOMALIES_SQL = ANOMALY_SERIES + "SELECT * FROM cancel_anomalies"
DELIVERY_DURATION_ANOMALIES_SQL = ANOMALY_SERIES + "SELECT * FROM duration_anomalies"


def _iqr_summary(name: str, desc: str) -> str:
    return f"""
SELECT '{desc}' AS metric_desc, 'Time-Series' AS analysis_mode, f.frequency, 'IQR' AS method,
       coalesce(l.total_points, 0)::BIGINT AS total_points, coalesce(a.n, 0)::BIGINT AS anomaly_count,
       coalesce(a.n * 100.0 / nullif(l.total_points, 0), 0.0) AS anomaly_rate, l.lower_limit, l.upper_limit,
       CASE WHEN l.total_points > 0 THEN 'IQR Limits: ' || format('{{:,.2f}}', l.lower_limit) || ' to '
            || format('{{:,.2f}}', l.upper_limit) ELSE 'N/A - Empty Data' END AS limit_description
FROM (VALUES ('Daily'), ('Weekly')) f(frequency)
LEFT JOIN {name}_fences l USING (frequency)
LEFT JOIN (SELECT frequency, count(*) AS n FROM {name}_anomalies GROUP BY frequency) a USING (frequency)"""


ANOMALY_SUMMARY_SQL = ANOMALY_SERIES + " UNION ALL ".join([
    _iqr_summary("sales", "Total Sales"), _iqr_summary("volume", "Total Successful Orders"),
    _iqr_summary("cancel", "Total Order Cancellations"), """
SELECT 'Delivery Duration in days', 'Distributional (Static)', 'N/A', 'Z-Score', total_points::BIGINT,
       (SELECT count(*) FROM duration_anomalies)::BIGINT,
       coalesce((SELECT count(*) FROM duration_anomalies) * 100.0 / nullif(total_points, 0), 0.0),
       CASE WHEN total_points > 0 THEN m - 3 * s END, CASE WHEN total_points > 0 THEN m + 3 * s END,
       CASE WHEN total_points > 0 THEN 'Z-Score Limit: > +/- 3.0 Standard Deviations' ELSE 'N/A - Empty Data' END
FROM duration_stats"""])

TOP_ANOMALIES_SQL = ANOMALY_SERIES + """
, tagged AS (
    SELECT 'Total Sales' AS metric_desc, * FROM sales_anomalies
    UNION ALL SELECT 'Total Successful Orders', * FROM volume_anomalies
    UNION ALL SELECT 'Total Order Cancellations', * FROM cancel_anomalies
    UNION ALL SELECT 'Delivery Duration in days', frequency, index_id, value, type, method_details
              FROM duration_anomalies),
ranked AS (SELECT *, row_number() OVER (PARTITION BY metric_desc, frequency ORDER BY value DESC, index_id) AS rank
           FROM tagged)
SELECT metric_desc, frequency, rank, index_id, value, type, method_details FROM ranked WHERE rank <= 5"""

# Business-rule checks.
CHECK_DELIVERY_DATES_SQL = STAGED_TABLES + """
SELECT order_id, order_status, order_delivered_customer_date FROM stg_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL"""

CHECK_PAYMENT_TOTALS_SQL = STAGED_TABLES + """
SELECT o.order_id, p.payment_value, CAST(t.total_price + t.total_freight_value AS DECIMAL(18,2)) AS expected_payment
FROM stg_orders o JOIN payment_totals p ON o.order_id = p.order_id JOIN item_totals t ON o.order_id = t.order_id
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced')
  AND abs(p.payment_value - (t.total_price + t.total_freight_value)) > 0.10"""

CHECK_MISSING_PAYMENTS_SQL = STAGED_TABLES + """
SELECT order_id, order_status FROM stg_orders
WHERE order_status IN ('delivered', 'shipped', 'invoiced')
  AND order_id NOT IN (SELECT order_id FROM payment_totals WHERE order_id IS NOT NULL)"""

CHECK_MISSING_ITEMS_SQL = STAGED_TABLES + """
SELECT order_id, order_status FROM stg_orders
WHERE order_status IN ('delivered', 'shipped', 'invoiced')
  AND order_id NOT IN (SELECT order_id FROM item_totals WHERE order_id IS NOT NULL)"""

CHECK_REFUND_LIABILITY_SQL = STAGED_TABLES + """
SELECT o.order_id, o.order_status, p.payment_value
FROM stg_orders o JOIN payment_totals p ON o.order_id = p.order_id
WHERE o.order_status IN ('canceled', 'unavailable')"""

CHECK_ORPHAN_KEYS_SQL = STAGED_TABLES + """
, orphans AS (
    SELECT 'order_items.order_id->orders.order_id' AS relationship, order_id AS key_value FROM stg_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items.product_id->products.product_id', product_id FROM stg_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items.seller_id->sellers.seller_id', seller_id FROM stg_items
    WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM stg_sellers WHERE seller_id IS NOT NULL)
    UNION ALL
    SELECT 'order_payments.order_id->orders.order_id', order_id FROM stg_payments
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'order_reviews.order_id->orders.order_id', order_id FROM stg_reviews
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'orders.customer_id->customers.customer_id', customer_id FROM stg_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL))
SELECT relationship, key_value, count(*) AS child_rows FROM orphans GROUP BY ALL"""


def _column_rules_sql() -> str:
    not_null = {
        "stg_customers:stage_customers": ["customer_id", "customer_unique_id"],
        "stg_geolocation_points:stage_geolocation": ["latitude", "longitude"],
        "stg_items:stage_order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
        "stg_payments:stage_order_payments": ["order_id", "payment_value", "payment_installments"],
        "stg_reviews:stage_order_reviews": ["review_id", "order_id"],
        "stg_orders:stage_orders": ["order_id", "customer_id"],
        "stg_products:stage_products": ["product_id"],
        "stg_sellers:stage_sellers": ["seller_id"],
    }
    unique = [("stg_customers", "stage_customers", "customer_id"), ("stg_orders", "stage_orders", "order_id"),
              ("stg_products", "stage_products", "product_id"), ("stg_sellers", "stage_sellers", "seller_id")]
    accepted = [("stg_payments", "stage_order_payments", "payment_type",
                 "'credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'"),
                ("stg_orders", "stage_orders", "order_status",
                 "'delivered', 'approved', 'canceled', 'shipped', 'invoiced', 'processing', 'unavailable', 'created'")]
    negative = [("stg_items", "stage_order_items", "price"), ("stg_items", "stage_order_items", "freight_value"),
                ("stg_payments", "stage_order_payments", "payment_value"),
                ("stg_payments", "stage_order_payments", "payment_installments")]
    parts = []
    for key, cols in not_null.items():
        source, table = key.split(":")
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"NULL::VARCHAR AS value, count(*) AS rows FROM {source} WHERE {c} IS NULL HAVING count(*) > 0")
    for source, table, c in unique:
        parts.append(f"SELECT '{table}', '{c}', 'unique', CAST({c} AS VARCHAR), count(*) FROM {source} "
                     f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")
    for source, table, c, values in accepted:
        parts.append(f"SELECT '{table}', '{c}', 'accepted_values', CAST({c} AS VARCHAR), count(*) FROM {source} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values}) GROUP BY {c}")
    for source, table, c in negative:
        parts.append(f"SELECT '{table}', '{c}', 'not_negative', CAST({c} AS VARCHAR), count(*) FROM {source} "
                     f"WHERE {c} < 0 GROUP BY {c}")
    return (STAGED_TABLES + ", stg_geolocation_points AS (SELECT DISTINCT zip_code_prefix, latitude, longitude FROM geo_typed) "
            + " UNION ALL ".join(parts))


CHECK_COLUMN_RULES_SQL = _column_rules_sql()


# Profiles of the raw tables, generated from their declared schemas.
def _profile_sql() -> tuple[str, str, str]:
    from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
    tables, nulls, numeric = [], [], []
    for name in RAW_TABLES:
        schema = RAW_SCHEMAS[name]
        upper = name.upper()
        tables.append(f"SELECT '{upper}' AS df_name, (SELECT count(*) FROM {name}) AS total_rows, "
                      f"{len(schema.fields)}::BIGINT AS total_columns, "
                      f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
                      f"AS total_duplicated_rows")
        for f in schema.fields:
            dtype = f.dataType.simpleString()
            missing = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if dtype == "double" else "")
            nulls.append(f"SELECT '{upper}' AS df_name, '{f.name}' AS column_name, '{dtype}' AS dtype, "
                         f"count(*) FILTER (WHERE {missing}) AS null_count, "
                         f"coalesce(round(count(*) FILTER (WHERE {missing}) * 100.0 / nullif(count(*), 0), 3), 0.0) "
                         f"AS null_percent FROM {name}")
            if dtype in ("bigint", "double"):
                numeric.append(f"SELECT '{upper}' AS df_name, '{f.name}' AS column_name, "
                               f"CAST(min({f.name}) AS DOUBLE) AS min, "
                               f"quantile_cont(CAST({f.name} AS DOUBLE), 0.5) AS median, "
                               f"CAST(max({f.name}) AS DOUBLE) AS max FROM {name}")
    return " UNION ALL ".join(tables), " UNION ALL ".join(nulls), " UNION ALL ".join(numeric)


_TABLES, _NULLS, _NUMERIC = _profile_sql()
PROFILE_TABLE_SQL = _TABLES
PROFILE_NULLS_SQL = _NULLS
PROFILE_NUMERIC_SQL = _NUMERIC
HIGH_NULL_COLUMNS_SQL = f"""
WITH n AS ({_NULLS}), e AS (SELECT * FROM n WHERE null_percent > 5.0)
SELECT row_number() OVER (ORDER BY null_percent DESC, df_name, column_name) AS rank, df_name, column_name,
       null_percent, (SELECT count(*) FROM e) AS eligible_count
FROM e ORDER BY rank LIMIT 5"""
DATASET_QUALITY_SUMMARY_SQL = f"""
WITH t AS ({_TABLES}), n AS ({_NULLS})
SELECT count(*) AS total_tables, CAST(sum(total_rows) AS BIGINT) AS total_rows,
       CAST(sum(total_columns) AS BIGINT) AS total_columns,
       CAST(sum(total_duplicated_rows) AS BIGINT) AS total_duplicated_rows,
       (SELECT count(*) FROM n WHERE null_count = 0) AS complete_columns,
       round((SELECT count(*) FROM n WHERE null_count = 0) * 100.0 / sum(total_columns), 2) AS completeness_pct
FROM t"""

PAYMENT_TYPE_SUMMARY_SQL = STAGED_TABLES + """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_value,
       round(CAST(sum(payment_value) AS DOUBLE) * 100 / nullif(CAST((SELECT sum(payment_value) FROM stg_payments) AS DOUBLE), 0), 2)
           AS value_share_pct,
       round(avg(payment_installments), 2) AS avg_installments
FROM stg_payments GROUP BY payment_type"""

SELLER_DAILY_REVENUE_ANOMALIES_SQL = STAGED_TABLES + """
, seller_days AS (
    SELECT i.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
           CAST(sum(i.price + i.freight_value) AS DOUBLE) AS value
    FROM stg_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE o.order_status IN ('delivered', 'shipped')
    GROUP BY ALL HAVING sum(i.price + i.freight_value) > 0),
seller_fences AS (
    SELECT seller_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM seller_days GROUP BY seller_id)
SELECT d.seller_id, d.order_purchase_date, d.value,
       CASE WHEN d.value > f.q3 + 1.5 * (f.q3 - f.q1) THEN 'Peak (High)' ELSE 'Valley (Low)' END AS type,
       f.q1 - 1.5 * (f.q3 - f.q1) AS lower_limit, f.q3 + 1.5 * (f.q3 - f.q1) AS upper_limit
FROM seller_days d JOIN seller_fences f USING (seller_id)
WHERE d.value > f.q3 + 1.5 * (f.q3 - f.q1) OR d.value < f.q1 - 1.5 * (f.q3 - f.q1)"""


def _cohort_sql(period: str, index: str) -> str:
    """Cohort matrix for another period unit: ``period`` maps a date d to its period start,
    ``index`` the whole units between period starts c and o."""
    body = COHORT_MART.replace(
        "CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS order_period",
        period.format(d="CAST(order_purchase_timestamp AS DATE)") + " AS order_period").replace(
        "CAST(date_diff('month', c.cohort_period, c.order_period) AS BIGINT)",
        "CAST(" + index.format(c="c.cohort_period", o="c.order_period") + " AS BIGINT)")
    return STAGED_TABLES + body + "SELECT * FROM detail UNION ALL SELECT * FROM weighted"


# Weeks start on Sunday (DuckDB's dayofweek counts Sunday as 0).
CUSTOMER_COHORTS_WEEKLY_SQL = _cohort_sql("CAST({d} - CAST(dayofweek({d}) AS INTEGER) AS DATE)",
                                          "date_diff('day', {c}, {o}) // 7")
CUSTOMER_COHORTS_QUARTERLY_SQL = _cohort_sql("CAST(date_trunc('quarter', {d}) AS DATE)",
                                             "date_diff('month', {c}, {o}) // 3")

SELLER_MONTHLY_PERFORMANCE_SQL = STAGED_TABLES + """
, dl AS (
    SELECT order_id, CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS month,
           order_delivered_customer_date IS NOT NULL AS has_delivery,
           CAST(trunc(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0) AS BIGINT) AS days,
           coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS on_time
    FROM fact WHERE order_status = 'delivered'),
per_seller AS (
    SELECT i.seller_id, dl.month, count(DISTINCT i.order_id) AS total_orders, count(*) AS total_items_sold,
           CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS total_revenue,
           count(*) FILTER (WHERE has_delivery) AS delivered_items,
           count(*) FILTER (WHERE has_delivery AND on_time) AS on_time_items, avg(days) AS avg_days
    FROM stg_items i JOIN dl ON i.order_id = dl.order_id GROUP BY ALL),
per_month AS (SELECT month, sum(total_revenue) AS month_revenue FROM per_seller GROUP BY month)
SELECT s.seller_id, s.month, s.total_orders, s.total_items_sold, s.total_revenue,
       round(CAST(s.total_revenue AS DOUBLE) * 100 / nullif(CAST(p.month_revenue AS DOUBLE), 0), 2) AS month_revenue_pct,
       round(s.on_time_items * 100.0 / nullif(s.delivered_items, 0), 2) AS on_time_rate,
       round(s.avg_days, 2) AS avg_delivery_days
FROM per_seller s JOIN per_month p ON s.month IS NOT DISTINCT FROM p.month"""


def _table_quality_sql() -> str:
    from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
    distinct = []
    for name in RAW_TABLES:
        for f in RAW_SCHEMAS[name].fields:
            if f.dataType.simpleString() == "string":
                distinct.append(
                    f"SELECT '{name.upper()}' AS df_name, '{f.name}' AS column_name, "
                    f"count(DISTINCT {f.name}) + CAST(count(*) FILTER (WHERE {f.name} IS NULL) > 0 AS INTEGER) "
                    f"AS unique_count FROM {name}")
    return f"""
WITH t AS ({_TABLES}), n AS ({_NULLS}), u AS ({" UNION ALL ".join(distinct)}),
null_stats AS (SELECT df_name, count(*) FILTER (WHERE null_count > 0) AS columns_with_nulls,
                      coalesce(sum(null_count) FILTER (WHERE null_count > 0), 0) AS total_nulls
               FROM n GROUP BY df_name),
types AS (SELECT df_name, string_agg(dtype || ': ' || k, ', ' ORDER BY dtype) AS dtype_counts
          FROM (SELECT df_name, dtype, count(*) AS k FROM n GROUP BY ALL) GROUP BY df_name),
low AS (SELECT df_name, count(*) AS low_cardinality_count,
               array_to_string(list(column_name || ' (' || unique_count || ')'
                                    ORDER BY unique_count, column_name)[1:3], ', ') AS low_cardinality_columns
        FROM u WHERE unique_count < 10 GROUP BY df_name)
SELECT t.df_name,
       coalesce(round(t.total_duplicated_rows * 100.0 / nullif(t.total_rows, 0), 2), 0.0) AS duplicate_pct,
       CAST(coalesce(s.columns_with_nulls, 0) AS BIGINT) AS columns_with_nulls,
       CAST(coalesce(s.total_nulls, 0) AS BIGINT) AS total_nulls,
       CAST(coalesce(l.low_cardinality_count, 0) AS BIGINT) AS low_cardinality_count,
       coalesce(l.low_cardinality_columns, '') AS low_cardinality_columns, y.dtype_counts
FROM t LEFT JOIN null_stats s USING (df_name) LEFT JOIN low l USING (df_name) LEFT JOIN types y USING (df_name)"""


TABLE_QUALITY_SUMMARY_SQL = _table_quality_sql()

# Geolocation with the place chosen per point: the smallest (city, province) pair, NULLs first.
PLACES = STAGED_TABLES + """
, points AS (
    SELECT zip_code_prefix, latitude, longitude,
           arg_min(struct_pack(city := city, province := province),
                   (city IS NOT NULL, coalesce(city, ''), province IS NOT NULL, coalesce(province, ''))) AS place
    FROM geo_typed GROUP BY ALL),
kept AS (
    SELECT * FROM points
    WHERE latitude > -30 AND latitude < 10 AND longitude > -80 AND longitude < -30),
zip_places AS (
    SELECT zip_code_prefix,
           arg_min(place, (place.city IS NOT NULL, coalesce(place.city, ''),
                           place.province IS NOT NULL, coalesce(place.province, ''))) AS place,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM kept GROUP BY zip_code_prefix)
"""

STAGE_GEOLOCATION_SQL = PLACES + """
SELECT zip_code_prefix, latitude, longitude, place.city AS city, place.province AS province FROM points"""

ZIP_CENTROIDS_SQL = PLACES + """
SELECT zip_code_prefix, place.city AS city, place.province AS province, latitude, longitude FROM zip_places"""

CHECK_COORDINATES_SQL = PLACES + """
SELECT zip_code_prefix, latitude, longitude, place.city AS city, place.province AS province FROM points
WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180"""

DIM_CUSTOMERS_SQL = PLACES + """
SELECT c.customer_id, c.customer_unique_id, c.zip_code_prefix, c.city, c.province, s.name AS province_name,
       z.latitude, z.longitude
FROM stg_customers c LEFT JOIN zip_places z ON c.zip_code_prefix = z.zip_code_prefix
LEFT JOIN state_names s ON s.abbreviation = z.place.province"""

DIM_SELLERS_SQL = PLACES + """
SELECT c.seller_id, c.zip_code_prefix, c.city, c.province, s.name AS province_name, z.longitude, z.latitude
FROM stg_sellers c LEFT JOIN zip_places z ON c.zip_code_prefix = z.zip_code_prefix
LEFT JOIN state_names s ON s.abbreviation = z.place.province"""

DELAY_ANALYSIS_SQL = STAGED_TABLES + f"""
, late AS (SELECT delay_vs_estimate AS d FROM {DELIVERY_ROWS} WHERE NOT on_time_flag),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE d > 1 AND d <= 3) AS b1, count(*) FILTER (WHERE d > 3 AND d <= 7) AS b2,
             count(*) FILTER (WHERE d > 7 AND d <= 14) AS b3, count(*) FILTER (WHERE d > 14) AS b4,
             round(avg(d), 2) AS a, max(d) AS mx, min(d) AS mn FROM late)
SELECT 0::BIGINT AS bracket_order, 'all late' AS bracket, n AS count,
       CASE WHEN n > 0 THEN 100.0 ELSE 0.0 END AS percentage,
       coalesce(a, 0.0) AS avg_delay, coalesce(mx, 0)::BIGINT AS max_delay, coalesce(mn, 0)::BIGINT AS min_delay FROM c
UNION ALL SELECT 1, '1-3 days late', b1, coalesce(round(b1 * 100.0 / nullif(n, 0), 2), 0.0), NULL, NULL, NULL FROM c
UNION ALL SELECT 2, '4-7 days late', b2, coalesce(round(b2 * 100.0 / nullif(n, 0), 2), 0.0), NULL, NULL, NULL FROM c
UNION ALL SELECT 3, '8-14 days late', b3, coalesce(round(b3 * 100.0 / nullif(n, 0), 2), 0.0), NULL, NULL, NULL FROM c
UNION ALL SELECT 4, '14+ days late', b4, coalesce(round(b4 * 100.0 / nullif(n, 0), 2), 0.0), NULL, NULL, NULL FROM c"""


def _spearman_sql() -> str:
    cols = ["total_items_sold", "avg_review_score", "avg_delivery_days"]
    pairs = []
    for x in cols:
        for y in cols:
            pairs.append(f"SELECT '{x}' AS x, '{y}' AS y, CAST({x} AS DOUBLE) AS a, CAST({y} AS DOUBLE) AS b "
                         f"FROM product_perf WHERE {x} IS NOT NULL AND {y} IS NOT NULL")
    return STAGED_TABLES + PRODUCT_MART + f"""
, long AS ({" UNION ALL ".join(pairs)}),
ranked AS (
    SELECT x, y, rank() OVER (PARTITION BY x, y ORDER BY a) + (count(*) OVER (PARTITION BY x, y, a) - 1) / 2.0 AS ra,
           rank() OVER (PARTITION BY x, y ORDER BY b) + (count(*) OVER (PARTITION BY x, y, b) - 1) / 2.0 AS rb
    FROM long),
grid AS (SELECT a.x, b.y FROM (VALUES {", ".join(f"('{c}')" for c in cols)}) a(x),
                              (VALUES {", ".join(f"('{c}')" for c in cols)}) b(y))
SELECT g.x, g.y, round(covar_samp(ra, rb) / nullif(stddev_samp(ra) * stddev_samp(rb), 0), 3) AS rho
FROM grid g LEFT JOIN ranked r ON g.x = r.x AND g.y = r.y GROUP BY g.x, g.y"""


PRODUCT_CORRELATIONS_SQL = _spearman_sql()

BUILD_STAR_SCHEMA_SQL = STAGED_TABLES + PRODUCT_MART + SELLER_MART + COHORT_MART + RFM_PEOPLE + """
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'fact_order_items', count(*) FROM stg_items
UNION ALL SELECT 'dim_customers', count(*) FROM stg_customers
UNION ALL SELECT 'dim_sellers', count(*) FROM stg_sellers
UNION ALL SELECT 'dim_products', count(*) FROM stg_products
UNION ALL SELECT 'dim_order_reviews', count(*) FROM stg_reviews
UNION ALL SELECT 'dim_date', date_diff('day', DATE '2020-01-01', DATE '2030-12-31')
UNION ALL SELECT 'customer_rfm', count(*) FROM rfm_people
UNION ALL SELECT 'customer_cohorts', (SELECT count(*) FROM detail) + (SELECT count(*) FROM weighted)
UNION ALL SELECT 'delivery_performance', count(*) FROM delivered_rows
UNION ALL SELECT 'product_performance', count(*) FROM product_perf
UNION ALL SELECT 'seller_performance', count(*) FROM seller_perf"""


def _data_tests_sql() -> str:
    from marketlens.plans import validation
    sources = {"stage_customers": "stg_customers", "stage_geolocation": "points", "stage_order_items": "stg_items",
               "stage_order_payments": "stg_payments", "stage_order_reviews": "stg_reviews",
               "stage_orders": "stg_orders", "stage_products": "stg_products", "stage_sellers": "stg_sellers",
               "dim_customers": "dim_c", "fact_order_items": "stg_items", "dim_order_reviews": "stg_reviews",
               "fact_orders": "fact", "dim_products": "stg_products", "dim_sellers": "dim_s"}
    parts = []
    for r in [*validation.STAGED_RULES, *validation.MART_RULES]:
        src, c = sources[r.table], r.column
        if r.kind == "not_null":
            failures = f"(SELECT count(*) FROM {src} WHERE {c} IS NULL)"
        elif r.kind == "not_negative":
            failures = f"(SELECT count(*) FROM {src} WHERE {c} < 0)"
        elif r.kind == "unique":
            failures = f"(SELECT count(*) FROM (SELECT {c} FROM {src} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
        else:
            values = ", ".join(f"'{v}'" for v in r.values)
            failures = f"(SELECT count(DISTINCT {c}) FROM {src} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
        parts.append(f"SELECT '{r.name}' AS rule, 'error' AS severity, {failures} AS failures")
    for r in validation.RELATIONSHIPS:
        child, parent = sources[r.table], sources[r.parent]
        parts.append(f"SELECT '{r.name}', 'error', (SELECT count(*) FROM {child} WHERE {r.column} IS NOT NULL AND "
                     f"{r.column} NOT IN (SELECT {r.field} FROM {parent} WHERE {r.field} IS NOT NULL))")
    bodies = {"check_coordinates": CHECK_COORDINATES_SQL[len(PLACES):],
              "check_delivery_dates": CHECK_DELIVERY_DATES_SQL[len(STAGED_TABLES):],
              "check_payment_totals": CHECK_PAYMENT_TOTALS_SQL[len(STAGED_TABLES):],
              "check_missing_payments": CHECK_MISSING_PAYMENTS_SQL[len(STAGED_TABLES):],
              "check_missing_items": CHECK_MISSING_ITEMS_SQL[len(STAGED_TABLES):],
              "check_refund_liability": CHECK_REFUND_LIABILITY_SQL[len(STAGED_TABLES):]}
    for name, severity in validation.BUSINESS_RULES:
        parts.append(f"SELECT '{name}', '{severity}', (SELECT count(*) FROM ({bodies[name]}))")
    dims = (", dim_c AS (" + DIM_CUSTOMERS_SQL[len(PLACES):] + "), dim_s AS ("
            + DIM_SELLERS_SQL[len(PLACES):] + ")")
    return (PLACES + dims + ", results AS (" + " UNION ALL ".join(parts) + ") "
            "SELECT rule, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status "
            "FROM results")


RUN_DATA_TESTS_SQL = _data_tests_sql()

# Delivered orders with a delivery time, and whether each was late.
DELIVERED_ORDERS = STAGED_TABLES + """
, delivered AS (
    SELECT order_id, bool_or(NOT coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)) AS late
    FROM fact WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL GROUP BY order_id)
"""

ORDER_STATUS_SUMMARY_SQL = STAGED_TABLES + """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, o.order_status, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', o.order_purchase_timestamp)) AS order_percent,
       sum(p.payment_value) AS paid_value
FROM stg_orders o LEFT JOIN payment_totals p ON o.order_id = p.order_id
GROUP BY date_trunc('month', o.order_purchase_timestamp), o.order_status"""

REVIEW_SCORE_DISTRIBUTION_SQL = DELIVERED_ORDERS + """
, r AS (SELECT DISTINCT * FROM stg_reviews),
again AS (SELECT order_id, count(*) AS n FROM r GROUP BY order_id),
scored AS (SELECT DISTINCT order_id, review_score FROM r WHERE order_id IS NOT NULL),
orders AS (
    SELECT s.review_score, count(*) AS orders, avg(CASE WHEN a.n > 1 THEN 100.0 ELSE 0 END) AS repeat_percent,
           avg(CASE WHEN d.late THEN 100.0 WHEN NOT d.late THEN 0 END) AS late_percent
    FROM scored s JOIN again a ON s.order_id = a.order_id LEFT JOIN delivered d ON s.order_id = d.order_id
    GROUP BY s.review_score)
SELECT r.review_score, count(*) AS reviews, 100.0 * count(*) / (SELECT count(*) FROM r) AS review_percent,
       any_value(o.orders) AS orders, any_value(o.repeat_percent) AS repeat_percent, any_value(o.late_percent) AS late_percent
FROM r JOIN orders o ON r.review_score IS NOT DISTINCT FROM o.review_score GROUP BY r.review_score"""

CITY_PERFORMANCE_SQL = STAGED_TABLES + r"""
SELECT upper(trim(c.province)) AS province,
       trim(regexp_replace(strip_accents(lower(c.city)), '\s+', ' ', 'g')) AS city,
       count(DISTINCT c.customer_unique_id) AS total_customers, count(*) AS total_orders, sum(f.payment_value) AS total_spending
FROM fact f JOIN stg_customers c ON f.customer_id = c.customer_id
WHERE f.order_status = 'delivered' GROUP BY 1, 2"""

DELIVERY_ROUTES_SQL = STAGED_TABLES + """
SELECT s.province AS seller_province, c.province AS customer_province, count(*) AS items,
       100.0 * count(*) FILTER (f.order_delivered_customer_date <= f.order_estimated_delivery_date) / count(*) AS on_time_percent,
       avg(trunc(epoch(f.order_delivered_customer_date - f.order_purchase_timestamp) / 86400)) AS avg_delivery_days,
       avg(trunc(epoch(f.order_delivered_carrier_date - f.order_purchase_timestamp) / 86400)) AS avg_fulfillment_days,
       sum(i.freight_value) AS total_freight,
       CASE WHEN sum(i.price) <> 0 THEN 100.0 * sum(i.freight_value)::DOUBLE / sum(i.price)::DOUBLE END AS freight_percent
FROM stg_items i JOIN fact f ON i.order_id = f.order_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id LEFT JOIN stg_customers c ON f.customer_id = c.customer_id
WHERE f.order_status = 'delivered' AND f.order_delivered_customer_date IS NOT NULL GROUP BY 1, 2"""

CATEGORY_DELAY_REVIEWS_SQL = DELIVERED_ORDERS + """
, held AS (SELECT DISTINCT i.order_id, p.product_category_name
           FROM stg_items i JOIN stg_products p ON i.product_id = p.product_id),
scores AS (SELECT order_id, avg(review_score) AS score FROM stg_reviews GROUP BY order_id)
SELECT h.product_category_name, count(*) AS orders, count(*) FILTER (d.late) AS late_orders,
       100.0 * count(*) FILTER (d.late) / count(*) AS late_percent,
       avg(s.score) FILTER (NOT d.late) AS on_time_score, avg(s.score) FILTER (d.late) AS late_score
FROM held h JOIN delivered d ON h.order_id = d.order_id LEFT JOIN scores s ON h.order_id = s.order_id
GROUP BY h.product_category_name"""

CATEGORIES_BOUGHT_TOGETHER_SQL = STAGED_TABLES + """
, bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
    FROM stg_items i JOIN fact f ON i.order_id = f.order_id JOIN stg_products p ON i.product_id = p.product_id
    JOIN stg_customers c ON f.customer_id = c.customer_id
    WHERE f.order_status = 'delivered' AND person IS NOT NULL AND category IS NOT NULL),
people AS (SELECT category, count(*) AS n FROM bought GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS people_both,
       any_value(pa.n) AS people_a, any_value(pb.n) AS people_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT person) FROM bought) / (any_value(pa.n)::DOUBLE * any_value(pb.n)) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category
JOIN people pa ON pa.category = a.category JOIN people pb ON pb.category = b.category GROUP BY 1, 2"""

SALES_CUBE_SQL = STAGED_TABLES + """
, sold AS (
    SELECT CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS month, c.province, p.product_category_name,
           f.order_id, c.customer_unique_id, i.price + i.freight_value AS revenue
    FROM stg_items i JOIN fact f ON i.order_id = f.order_id
    LEFT JOIN stg_customers c ON f.customer_id = c.customer_id LEFT JOIN stg_products p ON i.product_id = p.product_id
    WHERE f.order_status = 'delivered')
SELECT month, province, product_category_name, grouping(month) = 1 AS all_months, grouping(province) = 1 AS all_provinces,
       grouping(product_category_name) = 1 AS all_categories, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS people, count(*) AS units, sum(revenue) AS revenue
FROM sold GROUP BY CUBE (month, province, product_category_name)"""

ORDER_BACKLOG_SQL = STAGED_TABLES + """
, o AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_approved_at AS DATE) AS approved,
           CAST(order_delivered_carrier_date AS DATE) AS handed, CAST(order_delivered_customer_date AS DATE) AS delivered,
           CAST(order_estimated_delivery_date AS DATE) AS promised
    FROM stg_orders
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
waiting AS (
    SELECT d.day, o.bought IS NOT NULL AS open, coalesce(o.handed <= d.day, false) AS handed,
           coalesce(o.approved <= d.day, false) AS approved, coalesce(o.promised <= d.day, false) AS late
    FROM days d LEFT JOIN o ON o.bought <= d.day AND (o.delivered IS NULL OR o.delivered > d.day))
SELECT day, count(*) FILTER (open AND NOT handed AND NOT approved) AS awaiting_approval,
       count(*) FILTER (open AND NOT handed AND approved) AS awaiting_handover,
       count(*) FILTER (open AND handed) AS in_transit, count(*) FILTER (open) AS open_orders,
       count(*) FILTER (open AND late) AS overdue
FROM waiting GROUP BY day"""
