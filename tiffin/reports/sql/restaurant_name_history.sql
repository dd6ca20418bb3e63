WITH observed AS (
    SELECT _id, update_ts, max(name) AS name
    FROM restaurant_docs
    WHERE name IS NOT NULL AND update_ts > '2022-01-01'
    GROUP BY ALL
),
changes AS (
    SELECT * FROM observed
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY _id ORDER BY update_ts)
)
SELECT
    _id AS restaurant_id,
    (row_number() OVER history)::INTEGER AS version,
    name AS restaurant_name,
    update_ts AS active_from,
    lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER history AS active_to
FROM changes
WINDOW history AS (PARTITION BY _id ORDER BY update_ts)
