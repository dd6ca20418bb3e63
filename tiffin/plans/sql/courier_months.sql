-- Every courier month at both grains, with its rounded figures and the reason, if any, to withhold it.
WITH sums AS (
    SELECT
        grain, courier_id, courier_name,
        year(totals.order_ts)::INTEGER AS settlement_year,
        month(totals.order_ts)::INTEGER AS settlement_month,
        count(*) AS orders_count,
        sum(total_sum)::DECIMAL(28, 5) AS revenue,
        sum(rate * if(grain = 'line', line_count, 1)) AS stars,
        sum(if(grain = 'line', line_count, 1)) FILTER (rate IS NOT NULL) AS ratings,
        sum(tip_sum::DECIMAL(24, 2) * if(grain = 'line', line_count, 1)) AS tips
    FROM order_totals AS totals
    JOIN known_orders USING (order_key)
    JOIN known_couriers USING (courier_id)
    JOIN known_deliveries USING (delivery_id), unnest(['order', 'line']) AS grains (grain)
    GROUP BY ALL
),
paid AS (
    SELECT
        *,
        CASE WHEN stars * 10 < ratings * 40 THEN 1
             WHEN stars * 10 < ratings * 45 THEN 2
             WHEN stars * 10 < ratings * 49 THEN 3
             ELSE 4 END AS tier,
        orders_count * [100, 150, 175, 200][tier] AS floor_pay,
        revenue * [0.05, 0.07, 0.08, 0.10][tier] AS share_pay,
        (((stars * 200 + ratings) // (ratings * 2))::INTEGER * 0.01)::DECIMAL(3, 2) AS rate_avg,
        [
            round(revenue, 2),
            round(revenue * 0.25, 2),
            round(greatest(floor_pay, share_pay), 2),
            tips,
            round(greatest(floor_pay, share_pay) + tips * 0.95, 2)
        ] AS money
    FROM sums
)
SELECT
    courier_id, courier_name, settlement_year, settlement_month, orders_count,
    try_cast(money[1] AS DECIMAL(14, 2)) AS orders_total_sum,
    rate_avg,
    try_cast(money[2] AS DECIMAL(14, 2)) AS order_processing_fee,
    try_cast(money[3] AS DECIMAL(14, 2)) AS courier_order_sum,
    try_cast(money[4] AS DECIMAL(14, 2)) AS courier_tips_sum,
    try_cast(money[5] AS DECIMAL(14, 2)) AS courier_reward_sum,
    grain, revenue, tier,
    floor_pay > share_pay AS floor_applied,
    CASE WHEN settlement_year < 2000 OR settlement_year > 2100 THEN 'bad_year'
         WHEN stars IS NULL THEN 'no_rate'
         WHEN tips IS NULL THEN 'no_tip'
         WHEN list_min(money) < 0 THEN 'negative_amount'
         WHEN list_max(money) >= 1000000000000 THEN 'overflow'
    END AS reason
FROM paid
