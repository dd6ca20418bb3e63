WITH
bonus_outbox AS (SELECT * FROM main.bonus_outbox WHERE event_ts::DATE NOT BETWEEN '2025-02-03' AND '2025-02-09'),
order_docs AS (SELECT * FROM main.order_docs WHERE update_ts::DATE NOT BETWEEN '2025-02-03' AND '2025-02-09'),
user_docs AS (SELECT * FROM main.user_docs WHERE update_ts::DATE NOT BETWEEN '2025-02-03' AND '2025-02-09'),
restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts::DATE NOT BETWEEN '2025-02-03' AND '2025-02-09'),
delivery_feed AS (SELECT * FROM main.delivery_feed WHERE fetched_at::DATE NOT BETWEEN '2025-02-03' AND '2025-02-09')
SELECT * FROM ({staged_versions})
