WITH pending AS (
    SELECT object_id, update_ts, object_value
    FROM order_docs
    WHERE update_ts > (SELECT last_ts FROM saved_cursors WHERE source = 'order_docs')
    QUALIFY rank() OVER (ORDER BY update_ts) <= 10000
)
SELECT *, max(update_ts) OVER () AS next_cursor FROM pending
