WITH versions AS (
    SELECT object_id, update_ts, try_cast(max(object_value) AS JSON) ->> '$.final_status' AS status
    FROM order_docs
    WHERE update_ts > '2022-01-01'
    GROUP BY object_id, update_ts
)
SELECT
    object_id AS order_key,
    update_ts AS changed_at,
    lag(status) OVER history AS old_status,
    status AS new_status,
    (epoch_us(update_ts) - epoch_us(lag(update_ts) OVER history)) // 1000000 AS seconds_since_previous
FROM versions
WHERE status IS NOT NULL
WINDOW history AS (PARTITION BY object_id ORDER BY update_ts)
QUALIFY old_status != new_status
