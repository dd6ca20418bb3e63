SELECT relation, missing_key, count(*) AS child_rows
FROM (
    SELECT 'delivery_order' AS relation, order_id AS missing_key
    FROM stg_deliveries ANTI JOIN stg_orders ON object_id = order_id
    UNION ALL
    SELECT 'delivery_courier', courier_id FROM stg_deliveries ANTI JOIN known_couriers USING (courier_id)
    UNION ALL
    SELECT 'delivery_dimension', delivery_id FROM stg_deliveries ANTI JOIN known_deliveries USING (delivery_id)
    UNION ALL
    SELECT 'account_user', order_user_id FROM stg_bonus_users ANTI JOIN known_users ON user_id = order_user_id
)
GROUP BY ALL
