WITH moved AS (
    SELECT payee_type, payee_id, period_start, count(*) AS changed_orders
    FROM first_run_credits AS earlier
    FULL JOIN ({payout_credits known_products=second_run_products}) AS later
        USING (payee_type, payee_id, period_start, order_key)
    WHERE earlier.amounts IS DISTINCT FROM later.amounts
    GROUP BY ALL
)
SELECT
    payee_type, payee_id, period_start,
    CASE WHEN payee_type = 'courier' AND later.figures IS NOT NULL THEN coalesce(earlier.payee_name, later.payee_name)
         ELSE later.payee_name END AS payee_name,
    later.orders_count, later.orders_total_sum, later.order_processing_fee, later.reward_sum,
    earlier.reward_sum AS previous_reward_sum,
    coalesce(changed_orders, 0) AS changed_orders,
    CASE WHEN earlier.figures IS NULL THEN 'inserted'
         WHEN later.figures IS NULL THEN 'deleted'
         WHEN earlier.figures != later.figures THEN 'restated'
         WHEN payee_type = 'restaurant' AND earlier.payee_name != later.payee_name THEN 'renamed'
         ELSE 'unchanged' END AS change
FROM first_run_figures AS earlier
FULL JOIN ({payout_figures known_products=second_run_products}) AS later USING (payee_type, payee_id, period_start)
LEFT JOIN moved USING (payee_type, payee_id, period_start)
