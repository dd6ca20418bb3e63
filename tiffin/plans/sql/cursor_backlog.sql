WITH documents AS (
    SELECT 'order_docs' AS source, update_ts FROM order_docs
    UNION ALL SELECT 'user_docs', update_ts FROM user_docs
    UNION ALL SELECT 'restaurant_docs', update_ts FROM restaurant_docs
)
SELECT
    source,
    count(id) AS total_rows,
    count(*) FILTER (id > last_id) AS pending_rows,
    last_id::VARCHAR AS saved_cursor,
    greatest(last_id, max(id))::VARCHAR AS next_cursor
FROM saved_cursors LEFT JOIN bonus_outbox ON true
WHERE source = 'bonus_outbox'
GROUP BY source, last_id
UNION ALL
SELECT
    source,
    count(documents.source),
    count(*) FILTER (update_ts > last_ts),
    strftime(last_ts, '%Y-%m-%d %H:%M:%S.%f'),
    strftime(greatest(last_ts, max(update_ts)), '%Y-%m-%d %H:%M:%S.%f')
FROM saved_cursors LEFT JOIN documents USING (source)
WHERE source != 'bonus_outbox'
GROUP BY source, last_ts
