SELECT
    order_key, placed.restaurant_id, placed.user_id, courier_id, placed.order_ts, delivery_ts,
    (epoch_us(delivery_ts) - epoch_us(placed.order_ts)) // 1000000 AS wait_seconds,
    item_count, rate, tip_sum
FROM known_orders AS placed
JOIN known_deliveries USING (delivery_id)
JOIN order_headers USING (order_key)
WHERE placed.order_status = 'CLOSED'
    AND courier_id IS NOT NULL
    AND delivery_ts > placed.order_ts
    AND delivery_ts <= placed.order_ts + INTERVAL 24 HOUR
