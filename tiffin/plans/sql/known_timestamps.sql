-- The time dimension without its surrogate id.
SELECT DISTINCT
    order_ts AS ts,
    year(order_ts)::INTEGER AS year,
    month(order_ts)::INTEGER AS month,
    day(order_ts)::INTEGER AS day,
    order_ts::DATE AS date,
    strftime(order_ts, '%H:%M:%S') AS time
FROM order_headers
WHERE order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL
