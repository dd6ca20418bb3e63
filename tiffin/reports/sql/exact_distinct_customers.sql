-- The exact counts that the customer sketches estimate.
SELECT restaurant_id, month_start, count(*) AS orders, count(DISTINCT user_id) AS customers
FROM (SELECT *, date_trunc('month', order_ts)::DATE AS month_start FROM order_headers)
WHERE order_status = 'CLOSED' AND restaurant_id IS NOT NULL AND user_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY CUBE (restaurant_id, month_start)
HAVING count(*) > 0
