SELECT
    later.* REPLACE (coalesce(earlier.courier_name, later.courier_name) AS courier_name),
    earlier.courier_reward_sum AS previous_reward_sum
FROM courier_ledger AS later
LEFT JOIN ledger_at_payday AS earlier USING (courier_id, settlement_year, settlement_month)
