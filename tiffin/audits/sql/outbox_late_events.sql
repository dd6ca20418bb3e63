WITH log AS (
    SELECT *, max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM (SELECT DISTINCT id, event_ts, event_type FROM bonus_outbox)
)
SELECT *, (epoch_us(newest_before) - epoch_us(event_ts)) // 1000000 AS late_seconds
FROM log
WHERE event_ts + INTERVAL 15 MINUTE < newest_before
