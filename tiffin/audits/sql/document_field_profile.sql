WITH documents AS (
    SELECT 'order_docs' AS source, update_ts AS seen, try_cast(object_value AS JSON) AS doc FROM order_docs
    UNION ALL SELECT 'user_docs', update_ts, try_cast(object_value AS JSON) FROM user_docs
    UNION ALL SELECT 'bonus_outbox', event_ts, try_cast(event_value AS JSON) FROM bonus_outbox
),
fields AS (
    SELECT source, seen, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    source,
    field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS row_count,
    min(seen) AS first_seen,
    max(seen) AS last_seen
FROM fields
GROUP BY ALL
