SELECT line.*, header.restaurant_id
FROM order_item_lines AS line
JOIN order_headers AS header USING (order_key)
SEMI JOIN known_restaurants USING (restaurant_id)
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
