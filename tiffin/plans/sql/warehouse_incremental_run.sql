WITH
named AS (
    SELECT register.* REPLACE (coalesce(courier_name, payee_name) AS payee_name)
    FROM ({payout_register known_products=second_run_products}) AS register
    LEFT JOIN first_run_ledger
        ON payee_type = 'courier'
        AND payee_id = courier_id
        AND period_start = make_date(settlement_year, settlement_month, 1)
),
single AS (SELECT payee_type, payee_id, period_start, reward_sum AS single_run_reward FROM payout_register)
SELECT *, (coalesce(reward_sum, 0) - coalesce(single_run_reward, 0))::DECIMAL(24, 2) AS difference
FROM named FULL JOIN single USING (payee_type, payee_id, period_start)
