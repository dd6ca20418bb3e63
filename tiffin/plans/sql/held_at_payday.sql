WITH
bonus_outbox AS ({events_at_payday}),
order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2025-02-10'),
user_docs AS (SELECT * FROM main.user_docs WHERE update_ts < '2025-02-10'),
restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < '2025-02-10')
SELECT 'order' AS kind, order_key AS item_key, order_key, reason
FROM ({rejected_orders})
WHERE reason IN ('unknown_restaurant', 'unknown_user')
UNION ALL
SELECT 'event', event_id::VARCHAR, order_key, reason
FROM ({rejected_payments})
WHERE reason = 'unknown_order'
