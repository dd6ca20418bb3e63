SELECT
    order_key,
    order_ts,
    count(delivery_id) AS deliveries,
    min(delivery_ts) AS first_delivery_ts,
    count(delivery_id) = 0 AS overdue
FROM order_headers
LEFT JOIN stg_deliveries ON order_id = order_key AND delivery_ts BETWEEN order_ts AND order_ts + INTERVAL 2 HOUR
WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL
GROUP BY order_key, order_ts
