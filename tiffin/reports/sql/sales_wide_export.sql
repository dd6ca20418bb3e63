SELECT
    order_key, product_id,
    strftime(order_ts, '%Y-%m') AS order_month,
    order_ts, order_status, product_name, restaurant_name, user_login, courier_name, delivery_ts,
    count, total_sum, bonus_payment, bonus_grant
FROM fct_product_sales
JOIN known_orders USING (order_key)
JOIN known_restaurants USING (restaurant_id)
JOIN known_users USING (user_id)
JOIN known_products USING (product_id)
LEFT JOIN known_couriers USING (courier_id)
LEFT JOIN known_deliveries USING (delivery_id)
