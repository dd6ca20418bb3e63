WITH settings AS (
    SELECT source, try_cast(workflow_settings AS JSON) AS doc
    FROM unnest(['bonus_outbox', 'order_docs', 'user_docs', 'restaurant_docs']) AS sources (source)
    LEFT JOIN load_cursors ON workflow_key = source
)
SELECT
    source,
    coalesce(
        CASE WHEN regexp_full_match(json_extract(doc, '$.last_loaded_id'), '-?\d+')
            THEN try_cast(doc ->> '$.last_loaded_id' AS BIGINT)
        END,
        -1
    ) AS last_id,
    coalesce(
        CASE WHEN regexp_full_match(doc ->> '$.last_loaded_ts', '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(doc ->> '$.last_loaded_ts' AS TIMESTAMP)
        END,
        TIMESTAMP '2022-01-01'
    ) AS last_ts
FROM settings
