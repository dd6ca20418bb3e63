SELECT
    CASE WHEN restaurant_id IS NULL AND month_start IS NULL THEN 'total'
         WHEN restaurant_id IS NULL THEN 'month'
         WHEN month_start IS NULL THEN 'restaurant'
         ELSE 'restaurant_month' END AS level,
    restaurant_id,
    month_start,
    count(*) AS settlement_rows,
    sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum,
    sum(order_processing_fee)::DECIMAL(24, 2) AS order_processing_fee,
    sum(restaurant_reward_sum)::DECIMAL(24, 2) AS restaurant_reward_sum
FROM (SELECT *, date_trunc('month', settlement_date)::DATE AS month_start FROM settlement_report)
GROUP BY CUBE (restaurant_id, month_start)
HAVING count(*) > 0
