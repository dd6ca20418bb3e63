-- What each order adds to a restaurant's day and to a courier's month, whether or not that group is withheld.
SELECT
    'restaurant' AS payee_type, restaurant_id AS payee_id, order_ts::DATE AS period_start, order_key,
    [total_sum, bonus_payment, bonus_grant] AS amounts
FROM order_totals
UNION ALL
SELECT 'courier', courier_id, date_trunc('month', totals.order_ts)::DATE, order_key, [total_sum, rate, tip_sum]
FROM order_totals AS totals
JOIN known_orders USING (order_key)
JOIN known_couriers USING (courier_id)
JOIN known_deliveries USING (delivery_id)
