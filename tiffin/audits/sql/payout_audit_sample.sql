SELECT
    order_key,
    restaurant_id,
    month_start,
    (row_number() OVER (stratum ORDER BY sha256('audit:' || order_key)))::INTEGER AS draw,
    total_sum,
    count(*) OVER stratum AS group_orders,
    group_orders / least(group_orders, 3) AS weight
FROM (SELECT *, date_trunc('month', order_ts)::DATE AS month_start FROM order_totals)
WINDOW stratum AS (PARTITION BY restaurant_id, month_start)
QUALIFY draw <= 3
