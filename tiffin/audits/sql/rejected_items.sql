SELECT
    order_key,
    -1 AS position,
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN restaurant_name IS NULL THEN 'unknown_restaurant'
         WHEN item_count IS NULL THEN 'missing_items'
    END AS reason,
    restaurant_id
FROM order_headers
LEFT JOIN known_restaurants USING (restaurant_id)
WHERE reason IS NOT NULL
UNION ALL
SELECT
    order_key,
    position,
    CASE WHEN product_id IS NULL THEN 'missing_product_id'
         WHEN product_name IS NULL THEN 'missing_product_name'
         WHEN price IS NULL THEN 'missing_price'
    END AS reason,
    restaurant_id
FROM order_item_lines
JOIN order_headers USING (order_key)
WHERE reason IS NOT NULL
