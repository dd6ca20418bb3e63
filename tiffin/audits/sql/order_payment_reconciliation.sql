WITH sums AS (
    SELECT order_key, finished.restaurant_id, coalesce(ordered, 0)::DECIMAL(28, 5) AS items_sum, total_sum AS paid_sum
    FROM finished_orders AS finished
    LEFT JOIN (
        SELECT order_key, sum(price::DECIMAL(24, 2) * quantity) AS ordered FROM order_item_lines GROUP BY order_key
    ) USING (order_key)
    LEFT JOIN order_totals USING (order_key)
    WHERE order_status = 'CLOSED'
)
SELECT
    order_key,
    restaurant_id,
    CASE WHEN paid_sum IS NULL THEN 'unpaid' WHEN paid_sum < items_sum THEN 'underpaid' ELSE 'overpaid' END AS finding,
    items_sum,
    paid_sum,
    (coalesce(paid_sum, 0) - items_sum)::DECIMAL(28, 5) AS difference
FROM sums
WHERE paid_sum IS DISTINCT FROM items_sum
