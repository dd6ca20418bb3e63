SELECT order_id, delivery_id, courier_id, delivery_ts, rate, tip_sum
FROM valid_delivery_records
QUALIFY row_number() OVER (
    PARTITION BY order_id, delivery_id
    ORDER BY fetched_at DESC, delivery_ts DESC, courier_id DESC, rate DESC NULLS LAST, tip_sum DESC NULLS LAST
) = 1
