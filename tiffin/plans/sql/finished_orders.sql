SELECT order_key, order_status, restaurant_id, order_ts, user_id
FROM order_headers
SEMI JOIN known_restaurants USING (restaurant_id)
SEMI JOIN known_users USING (user_id)
WHERE order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL
