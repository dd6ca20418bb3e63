SELECT rule, order_id, delivery_id, courier_id, delivery_ts, rate, tip_sum, fetched_at
FROM (
    SELECT *, unnest([
        CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
        CASE WHEN delivery_id IS NULL THEN 'missing_delivery_id' END,
        CASE WHEN courier_id IS NULL THEN 'missing_courier_id' END,
        CASE WHEN delivery_ts IS NULL THEN 'missing_delivery_ts' WHEN delivered_at IS NULL THEN 'bad_delivery_ts' END,
        CASE WHEN rate < 1 OR rate > 5 THEN 'rate_out_of_range' END
    ]) AS rule
    FROM timed_delivery_records
)
WHERE rule IS NOT NULL
