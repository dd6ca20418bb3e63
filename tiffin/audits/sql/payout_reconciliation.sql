WITH marts AS (
    SELECT date_trunc('month', settlement_date)::DATE AS month_start, orders_count AS settled,
        orders_total_sum AS sold, order_processing_fee AS fee, restaurant_reward_sum
    FROM settlement_report
    UNION ALL BY NAME
    SELECT make_date(settlement_year, settlement_month, 1) AS month_start, orders_count AS credited,
        orders_total_sum AS delivered, courier_tips_sum, courier_reward_sum
    FROM courier_ledger
)
SELECT
    month_start,
    coalesce(sum(sold), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(fee), 0)::DECIMAL(24, 2) AS fees,
    coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(24, 2) AS restaurant_payouts,
    coalesce(sum(delivered), 0)::DECIMAL(24, 2) AS courier_revenue,
    coalesce(sum(courier_tips_sum), 0)::DECIMAL(24, 2) AS tips,
    coalesce(sum(courier_reward_sum), 0)::DECIMAL(24, 2) AS courier_payouts,
    (coalesce(sum(settled), 0) - coalesce(sum(credited), 0))::BIGINT AS uncredited_orders,
    (revenue - courier_revenue)::DECIMAL(24, 2) AS uncredited_revenue,
    (fees + tips - courier_payouts)::DECIMAL(24, 2) AS platform_margin
FROM marts
GROUP BY month_start
