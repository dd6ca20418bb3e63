WITH dropped_events AS (
    SELECT
        event_id,
        order_key,
        CASE WHEN doc IS NULL THEN 'unreadable'
             WHEN order_key IS NULL THEN 'missing_order_id'
             WHEN order_key NOT IN (SELECT order_key FROM finished_orders) THEN 'unknown_order'
             WHEN event_id IN (SELECT event_id FROM matched_payment_lines WHERE is_bad) THEN 'bad_line'
        END AS reason
    FROM payment_events
)
SELECT event_id, -1 AS position, reason, order_key, NULL::VARCHAR AS product_id
FROM dropped_events
WHERE reason IS NOT NULL
UNION ALL
SELECT event_id, position, if(is_known, 'product_not_active', 'unknown_product'), order_key, product_id
FROM matched_payment_lines
WHERE NOT is_matched AND event_id IN (SELECT event_id FROM dropped_events WHERE reason IS NULL)
