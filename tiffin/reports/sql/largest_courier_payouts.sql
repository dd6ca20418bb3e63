SELECT
    courier_id, settlement_year, settlement_month,
    (row_number() OVER (ORDER BY courier_reward_sum DESC, courier_id, settlement_year, settlement_month))::INTEGER
        AS place,
    courier_name, orders_count, courier_reward_sum
FROM courier_ledger
QUALIFY place <= 1000
