SELECT
    restaurant_id,
    settlement_date,
    CASE WHEN earlier.orders_count IS NULL THEN 'inserted'
         WHEN later.orders_count IS NULL THEN 'deleted'
         WHEN earlier = later THEN 'unchanged'
         ELSE 'updated' END AS change,
    earlier.restaurant_reward_sum AS old_reward,
    later.restaurant_reward_sum AS new_reward,
    (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(24, 2) AS adjustment
FROM settlements_at_payday AS earlier
FULL JOIN settlement_report AS later USING (restaurant_id, settlement_date)
