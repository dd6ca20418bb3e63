SELECT
    time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start,
    count(DISTINCT event_id) AS events,
    count(*) AS line_count,
    coalesce(sum(product_cost), 0)::DECIMAL(28, 5) AS product_cost,
    coalesce(sum(bonus_payment), 0)::DECIMAL(28, 5) AS bonus_payment,
    coalesce(sum(bonus_grant), 0)::DECIMAL(28, 5) AS bonus_grant
FROM payment_lines
GROUP BY ALL
