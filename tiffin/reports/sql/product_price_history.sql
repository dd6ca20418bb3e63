WITH observed AS (
    SELECT product_id, update_ts, price
    FROM accepted_items
    QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY order_key DESC, position DESC) = 1
),
changes AS (
    SELECT * FROM observed
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY update_ts)
)
SELECT
    product_id,
    (row_number() OVER history)::INTEGER AS version,
    price AS product_price,
    update_ts AS active_from,
    lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER history AS active_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY update_ts)
