WITH waits AS (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month_start, count(*) AS trips,
        list(wait_seconds ORDER BY wait_seconds) AS sorted
    FROM delivery_trips
    GROUP BY ALL
)
SELECT
    restaurant_id, month_start, trips,
    sorted[(trips * 50 + 99) // 100] AS p50_seconds,
    sorted[(trips * 90 + 99) // 100] AS p90_seconds,
    sorted[(trips * 99 + 99) // 100] AS p99_seconds,
    sorted[trips] AS max_seconds
FROM waits
