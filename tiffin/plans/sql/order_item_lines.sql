WITH elements AS (
    SELECT order_key, update_ts, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(doc, '$.order_items[*]') AS items FROM order_documents)
)
SELECT
    order_key,
    position::INTEGER AS position,
    update_ts,
    item ->> '$.id' AS product_id,
    item ->> '$.name' AS product_name,
    CASE WHEN regexp_full_match(json_extract(item, '$.price'), '-?\d.*|"-?\d+(\.\d+)?"')
        THEN try_cast(item ->> '$.price' AS DECIMAL(14, 2))
    END AS price,
    CASE WHEN regexp_full_match(json_extract(item, '$.quantity'), '-?\d+')
        THEN try_cast(item ->> '$.quantity' AS INTEGER)
    END AS quantity
FROM elements
