SELECT
    restaurant_id,
    settlement_date,
    restaurant_reward_sum,
    (sum(restaurant_reward_sum) OVER this_month)::DECIMAL(24, 2) AS month_to_date_reward,
    (sum(orders_count) OVER last_week)::BIGINT AS week_orders,
    (sum(orders_total_sum) OVER last_week)::DECIMAL(24, 2) AS week_revenue
FROM settlement_report
WINDOW
    this_month AS (PARTITION BY restaurant_id, date_trunc('month', settlement_date) ORDER BY settlement_date),
    last_week AS (PARTITION BY restaurant_id ORDER BY settlement_date RANGE INTERVAL 6 DAY PRECEDING)
