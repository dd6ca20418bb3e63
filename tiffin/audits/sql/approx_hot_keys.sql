WITH keys AS (
    SELECT 'courier' AS kind, courier_id AS key_value FROM delivery_feed
    UNION ALL SELECT 'restaurant', try_cast(object_value AS JSON) ->> '$.restaurant.id' FROM order_docs
    UNION ALL SELECT 'user', try_cast(object_value AS JSON) ->> '$.user.id' FROM order_docs
)
SELECT kind, key_value, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
QUALIFY estimated_rows * 100 >= total_rows
