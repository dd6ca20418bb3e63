WITH days AS (
    SELECT
        restaurant_id,
        restaurant_name,
        order_ts::DATE AS settlement_date,
        count(*) AS orders_count,
        try_cast(round(sum(total_sum), 2) AS DECIMAL(14, 2)) AS orders_total_sum,
        try_cast(round(sum(bonus_payment), 2) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
        try_cast(round(sum(bonus_grant), 2) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
        try_cast(round(sum(total_sum) * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
        try_cast(round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS DECIMAL(14, 2)) AS restaurant_reward_sum
    FROM order_totals
    JOIN known_restaurants USING (restaurant_id)
    GROUP BY ALL
)
SELECT * FROM days WHERE COLUMNS(*) IS NOT NULL
