WITH held (job, reason) AS (
    SELECT 'stg_bonus_ranks',
        CASE WHEN name IS NULL THEN 'missing_name'
             WHEN bonus_percent IS NULL THEN 'missing_bonus_percent'
             WHEN min_payment_threshold IS NULL THEN 'missing_min_payment_threshold'
             WHEN bonus_percent < 0 THEN 'negative_bonus_percent'
             WHEN min_payment_threshold < 0 THEN 'negative_min_payment_threshold' END
    FROM bonus_ranks
    UNION ALL
    SELECT 'stg_bonus_users', 'missing_order_user_id' FROM bonus_users WHERE order_user_id IS NULL
    UNION ALL
    SELECT 'stg_bonus_events', 'missing_event_value' FROM bonus_outbox WHERE id > -1 AND event_value IS NULL GROUP BY id
    UNION ALL
    SELECT 'stg_couriers', CASE WHEN _id IS NULL THEN 'missing_id' WHEN name IS NULL THEN 'missing_name' END
    FROM (SELECT DISTINCT * FROM courier_feed)
    UNION ALL
    SELECT 'stg_deliveries',
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN delivery_id IS NULL THEN 'missing_delivery_id'
             WHEN courier_id IS NULL THEN 'missing_courier_id'
             WHEN delivery_ts IS NULL THEN 'missing_delivery_ts'
             WHEN delivered_at IS NULL THEN 'bad_delivery_ts' END
    FROM (SELECT DISTINCT * FROM timed_delivery_records)
    UNION ALL
    SELECT 'dm_users',
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
             WHEN (doc ->> '$.name') IS NULL THEN 'missing_user_name'
             WHEN (doc ->> '$.login') IS NULL THEN 'missing_user_login' END
    FROM (SELECT try_cast(object_value AS JSON) AS doc FROM stg_users)
    UNION ALL
    SELECT 'dm_restaurants', 'missing_restaurant_name' FROM latest_restaurants WHERE name IS NULL
    UNION ALL
    SELECT 'dm_timestamps', if(readable, 'bad_date', 'unreadable')
    FROM order_headers
    WHERE NOT readable OR order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NULL
    UNION ALL
    SELECT 'dm_deliveries', 'rate_out_of_range' FROM stg_deliveries WHERE rate NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'dm_products', reason FROM rejected_items
    UNION ALL
    SELECT 'dm_orders', reason FROM rejected_orders
    UNION ALL
    SELECT 'fct_product_sales', reason FROM rejected_payments
    UNION ALL
    SELECT 'settlement_report', 'overflow'
    FROM (SELECT DISTINCT restaurant_id, order_ts::DATE AS settlement_date FROM order_totals)
    ANTI JOIN settlement_report USING (restaurant_id, settlement_date)
    UNION ALL
    SELECT 'courier_ledger', reason FROM ledger_violations
)
SELECT job, reason, count(*) AS rows_held
FROM held
WHERE reason IS NOT NULL
GROUP BY ALL
