SELECT
    'restaurant' AS payee_type, restaurant_id AS payee_id, settlement_date AS period_start,
    restaurant_name AS payee_name, orders_count, orders_total_sum, order_processing_fee,
    restaurant_reward_sum AS reward_sum
FROM settlement_report
UNION ALL
SELECT
    'courier', courier_id, make_date(settlement_year, settlement_month, 1),
    courier_name, orders_count, orders_total_sum, order_processing_fee,
    courier_reward_sum
FROM courier_ledger
