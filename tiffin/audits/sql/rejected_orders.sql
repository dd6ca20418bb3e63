SELECT
    order_key,
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN restaurant_name IS NULL THEN 'unknown_restaurant'
         WHEN order_ts IS NULL THEN 'bad_date'
         WHEN user_name IS NULL THEN 'unknown_user'
    END AS reason,
    update_ts, restaurant_id, user_id
FROM order_headers
LEFT JOIN known_restaurants USING (restaurant_id)
LEFT JOIN known_users USING (user_id)
WHERE (NOT readable OR order_status IN ('CLOSED', 'CANCELLED')) AND reason IS NOT NULL
