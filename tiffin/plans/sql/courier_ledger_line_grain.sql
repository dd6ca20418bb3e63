SELECT
    by_line.* EXCLUDE (grain, revenue, tier, floor_applied, reason),
    (by_line.courier_reward_sum - by_order.courier_reward_sum)::DECIMAL(14, 2) AS reward_difference
FROM courier_months AS by_line
LEFT JOIN courier_ledger AS by_order USING (courier_id, settlement_year, settlement_month)
WHERE grain = 'line' AND reason IS NULL
