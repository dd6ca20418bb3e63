WITH names AS (
    SELECT _id AS courier_id, fetched_at, max(name) AS name
    FROM courier_feed
    WHERE _id IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT courier_id, fetched_at, lag(name) OVER (PARTITION BY courier_id ORDER BY fetched_at) AS old_name,
        name AS new_name
    FROM (SELECT * FROM (SELECT DISTINCT courier_id FROM names), (SELECT DISTINCT fetched_at FROM names))
    LEFT JOIN names USING (courier_id, fetched_at)
)
SELECT
    courier_id,
    fetched_at,
    CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'renamed' END AS change,
    old_name,
    new_name
FROM grid
WHERE old_name IS DISTINCT FROM new_name
