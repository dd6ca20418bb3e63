WITH offered (job, rows_read, rows_skipped, rows_rejected) AS (
    SELECT 'stg_bonus_ranks', count(*), 0,
        count(*) FILTER ((name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0) IS NOT TRUE)
    FROM bonus_ranks
    UNION ALL
    SELECT 'stg_bonus_users', count(*), 0, count(*) - count(order_user_id) FROM bonus_users
    UNION ALL
    SELECT 'stg_bonus_events', count(*), count(*) FILTER (id <= -1), count(*) FILTER (id > -1 AND event_value IS NULL)
    FROM bonus_outbox
    UNION ALL
    SELECT 'stg_restaurants', count(*), count(*) FILTER ((update_ts > '2022-01-01') IS NOT TRUE), 0
    FROM restaurant_docs
    UNION ALL
    SELECT 'stg_orders', count(*), count(*) FILTER ((update_ts > '2022-01-01') IS NOT TRUE), 0 FROM order_docs
    UNION ALL
    SELECT 'stg_users', count(*), count(*) FILTER ((update_ts > '2022-01-01') IS NOT TRUE), 0 FROM user_docs
    UNION ALL
    SELECT 'stg_couriers', count(*), 0, count(*) FILTER (_id IS NULL OR name IS NULL) FROM courier_feed
    UNION ALL
    SELECT 'stg_deliveries', count(*), 0, count(*) - (SELECT count(*) FROM valid_delivery_records) FROM delivery_feed
),
stored (job, rows_stored, high_water) AS (
    SELECT 'stg_bonus_ranks', count(*), max(id)::VARCHAR FROM stg_bonus_ranks
    UNION ALL
    SELECT 'stg_bonus_users', count(*), max(id)::VARCHAR FROM stg_bonus_users
    UNION ALL
    SELECT 'stg_bonus_events', count(*), max(id)::VARCHAR FROM stg_bonus_events
    UNION ALL
    SELECT 'stg_restaurants', count(*), strftime(max(update_ts), '%Y-%m-%d %H:%M:%S.%f') FROM latest_restaurants
    UNION ALL
    SELECT 'stg_orders', count(*), strftime(max(update_ts), '%Y-%m-%d %H:%M:%S.%f') FROM stg_orders
    UNION ALL
    SELECT 'stg_users', count(*), strftime(max(update_ts), '%Y-%m-%d %H:%M:%S.%f') FROM stg_users
    UNION ALL
    SELECT 'stg_couriers', count(*), max(id) FROM stg_couriers
    UNION ALL
    SELECT 'stg_deliveries', count(*), strftime(max(delivery_ts), '%Y-%m-%d %H:%M:%S.%f') FROM stg_deliveries
)
SELECT
    job, rows_read, rows_skipped, rows_rejected,
    rows_read - rows_skipped - rows_rejected - rows_stored AS rows_superseded,
    rows_stored, high_water
FROM offered JOIN stored USING (job)
