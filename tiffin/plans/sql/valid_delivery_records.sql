SELECT order_id, delivery_id, courier_id, delivered_at AS delivery_ts, rate, tip_sum, fetched_at
FROM timed_delivery_records
WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL AND delivered_at IS NOT NULL
