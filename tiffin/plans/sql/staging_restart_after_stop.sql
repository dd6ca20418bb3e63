WITH sightings AS (
    SELECT
        object_id,
        CASE WHEN update_ts <= '2025-01-01' THEN 1 WHEN update_ts <= '2025-02-10 03:00:00' THEN 2 ELSE 3 END AS load
    FROM order_docs
    WHERE update_ts > '2022-01-01'
)
SELECT object_id, update_ts, object_value, min(load) AS first_load, max(load) AS last_load
FROM stg_orders JOIN sightings USING (object_id)
GROUP BY ALL
