-- The order dimension without its surrogate ids.
WITH last_delivery AS (
    SELECT * FROM stg_deliveries
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts DESC, delivery_id DESC) = 1
)
SELECT finished.*, courier.courier_id, delivery.delivery_id
FROM finished_orders AS finished
LEFT JOIN last_delivery ON last_delivery.order_id = finished.order_key
LEFT JOIN known_couriers AS courier ON courier.courier_id = last_delivery.courier_id
LEFT JOIN known_deliveries AS delivery ON delivery.delivery_id = last_delivery.delivery_id
