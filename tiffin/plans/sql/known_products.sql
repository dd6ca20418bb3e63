-- The product dimension without its surrogate id.
SELECT
    product_id,
    product_name,
    price AS product_price,
    min(update_ts) OVER (PARTITION BY product_id) AS active_from,
    TIMESTAMP '2099-12-31' AS active_to,
    restaurant_id
FROM accepted_items
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_ts DESC, order_key DESC, position DESC) = 1
