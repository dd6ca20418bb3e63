WITH steps AS (
    SELECT order_ts AS moment, 1 AS step FROM delivery_trips
    UNION ALL SELECT delivery_ts, -1 FROM delivery_trips
),
starts AS (
    SELECT moment, sum(step) OVER (ORDER BY moment RANGE UNBOUNDED PRECEDING) AS in_flight
    FROM steps
    QUALIFY step = 1
)
SELECT
    moment::DATE AS order_date,
    count(*) AS trips_started,
    max(in_flight)::BIGINT AS peak_in_flight,
    first(moment ORDER BY in_flight DESC, moment) AS peak_ts
FROM starts
GROUP BY ALL
