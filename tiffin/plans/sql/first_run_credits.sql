WITH
bonus_outbox AS ({events_at_payday}),
order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2025-02-10'),
user_docs AS (SELECT * FROM main.user_docs WHERE update_ts < '2025-02-10'),
restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < '2025-02-10'),
courier_feed AS (SELECT * FROM main.courier_feed WHERE fetched_at < '2025-02-10'),
delivery_feed AS (SELECT * FROM main.delivery_feed WHERE fetched_at < '2025-02-10')
SELECT * FROM ({payout_credits})
