WITH
bonus_outbox AS (SELECT * FROM main.bonus_outbox WHERE event_ts < '2025-02-10'),
order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2025-02-10'),
user_docs AS (SELECT * FROM main.user_docs WHERE update_ts < '2025-02-10'),
restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < '2025-02-10')
SELECT * FROM ({settlement_report})
