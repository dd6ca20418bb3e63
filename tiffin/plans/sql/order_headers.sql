SELECT
    order_key,
    update_ts,
    doc IS NOT NULL AS readable,
    doc ->> '$.final_status' AS order_status,
    CASE WHEN regexp_full_match(doc ->> '$.date', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(doc ->> '$.date' AS TIMESTAMP)
    END AS order_ts,
    doc ->> '$.restaurant.id' AS restaurant_id,
    doc ->> '$.user.id' AS user_id,
    CASE WHEN json_type(doc, '$.order_items') = 'ARRAY'
        THEN json_array_length(doc, '$.order_items')::INTEGER
    END AS item_count
FROM order_documents
