SELECT order_key, product_id, quantity AS count, price, product_cost AS total_sum, bonus_payment, bonus_grant
FROM matched_payment_lines
SEMI JOIN finished_orders USING (order_key)
WHERE is_matched AND event_id NOT IN (SELECT event_id FROM matched_payment_lines WHERE is_bad)
QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id DESC, position DESC) = 1
