WITH paid AS (
    SELECT *, settlement_year * 12 + settlement_month AS month_number
    FROM courier_months
    WHERE grain = 'order' AND reason IS NULL
),
-- Consecutive months in one tier share the difference between their number and their rank.
runs AS (
    SELECT *, month_number - row_number() OVER (PARTITION BY courier_id, tier ORDER BY month_number) AS run FROM paid
)
SELECT
    runs.courier_id, runs.settlement_year, runs.settlement_month, runs.tier, runs.floor_applied,
    earlier.tier AS previous_tier,
    (row_number() OVER (PARTITION BY runs.courier_id, runs.tier, run ORDER BY runs.month_number))::INTEGER
        AS months_in_tier
FROM runs
LEFT JOIN paid AS earlier ON earlier.courier_id = runs.courier_id AND earlier.month_number = runs.month_number - 1
