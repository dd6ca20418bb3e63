-- The rows of the five staging tables that resume after a cursor, in one layout.
SELECT 'stg_bonus_events' AS job, id::VARCHAR AS row_key, '' AS sub_key, event_ts AS ts, event_value AS content
FROM stg_bonus_events
UNION ALL
SELECT 'stg_restaurants', object_id, '', update_ts, json_array(name, menu_size)::VARCHAR FROM latest_restaurants
UNION ALL
SELECT 'stg_orders', object_id, '', update_ts, object_value FROM stg_orders
UNION ALL
SELECT 'stg_users', object_id, '', update_ts, object_value FROM stg_users
UNION ALL
SELECT 'stg_deliveries', order_id, delivery_id, delivery_ts, json_array(courier_id, rate, tip_sum::VARCHAR)::VARCHAR
FROM stg_deliveries
