WITH
order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2025-02-10'),
restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < '2025-02-10')
SELECT * FROM ({known_products})
