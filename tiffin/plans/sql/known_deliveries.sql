-- The delivery dimension without its surrogate id.
SELECT delivery_id, delivery_ts, rate, tip_sum
FROM stg_deliveries
WHERE rate IS NULL OR rate BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY delivery_ts DESC, order_id DESC) = 1
