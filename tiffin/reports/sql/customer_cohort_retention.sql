WITH activity AS (
    SELECT
        user_id,
        total_sum,
        date_trunc('month', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_ts)::INTEGER AS months_since
    FROM order_totals
)
SELECT
    cohort_month,
    months_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention,
    sum(total_sum)::DECIMAL(28, 5) AS revenue
FROM activity
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
