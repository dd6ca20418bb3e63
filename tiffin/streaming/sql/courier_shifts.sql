WITH moments AS (
    SELECT
        courier_id,
        delivery_ts,
        count(DISTINCT delivery_id) AS sightings,
        delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) + INTERVAL 2 HOUR AS rested
    FROM valid_delivery_records
    GROUP BY courier_id, delivery_ts
),
numbered AS (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift FROM moments
)
SELECT courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end, sum(sightings)::BIGINT AS sightings
FROM numbered
GROUP BY courier_id, shift
