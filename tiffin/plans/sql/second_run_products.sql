SELECT product_id, coalesce(earlier.active_from, later.active_from) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM ({known_products}) AS later
FULL JOIN ({first_run_products}) AS earlier USING (product_id)
WHERE later.product_id IS NOT NULL OR earlier.restaurant_id IN (SELECT restaurant_id FROM known_restaurants)
