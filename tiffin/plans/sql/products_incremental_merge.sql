WITH
earlier AS (
    WITH order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2025-02-10')
    SELECT * FROM ({known_products})
),
later AS (
    WITH order_docs AS (SELECT * FROM main.order_docs WHERE update_ts >= '2025-02-10')
    SELECT * FROM ({known_products})
)
SELECT
    product_id,
    coalesce(later.product_name, earlier.product_name) AS product_name,
    coalesce(later.product_price, earlier.product_price) AS product_price,
    coalesce(earlier.active_from, later.active_from) AS active_from,
    TIMESTAMP '2099-12-31' AS active_to,
    coalesce(later.restaurant_id, earlier.restaurant_id) AS restaurant_id,
    CASE WHEN earlier.product_id IS NULL THEN 'inserted'
         WHEN earlier.product_name != later.product_name
           OR earlier.product_price != later.product_price
           OR earlier.restaurant_id != later.restaurant_id THEN 'updated'
         ELSE 'unchanged' END AS change
FROM earlier FULL JOIN later USING (product_id)
