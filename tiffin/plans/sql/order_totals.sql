SELECT
    order_key, restaurant_id, user_id, order_ts,
    count(*) AS line_count,
    sum(total_sum)::DECIMAL(28, 5) AS total_sum,
    sum(bonus_payment)::DECIMAL(28, 5) AS bonus_payment,
    sum(bonus_grant)::DECIMAL(28, 5) AS bonus_grant
FROM finished_orders
JOIN fct_product_sales USING (order_key)
WHERE order_status = 'CLOSED'
GROUP BY ALL
