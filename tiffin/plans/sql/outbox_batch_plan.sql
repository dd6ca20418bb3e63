WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY id) + 1499) // 1500 AS batch_no
    FROM (SELECT DISTINCT id, event_ts FROM bonus_outbox WHERE id > -1)
)
SELECT
    batch_no,
    lag(max(id), 1, -1) OVER (ORDER BY batch_no) AS after_id,
    max(id) AS last_id,
    count(*) AS events,
    min(event_ts) AS min_event_ts,
    max(event_ts) AS max_event_ts
FROM numbered
GROUP BY batch_no
