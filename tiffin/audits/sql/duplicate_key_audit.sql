WITH keyed (source, key_1, key_2, content) AS (
    SELECT 'bonus_outbox', id::VARCHAR, '', to_json(raw) FROM bonus_outbox AS raw
    UNION ALL SELECT 'bonus_users', order_user_id, '', to_json(raw) FROM bonus_users AS raw
    UNION ALL SELECT 'order_docs', object_id, '', to_json(raw) FROM order_docs AS raw
    UNION ALL SELECT 'user_docs', object_id, '', to_json(raw) FROM user_docs AS raw
    UNION ALL SELECT 'delivery_feed', order_id, delivery_id, to_json(raw) FROM delivery_feed AS raw
)
SELECT source, key_1, key_2, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
