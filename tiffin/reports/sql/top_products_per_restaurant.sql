WITH sold AS (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month_start, product_id,
        sum(count)::BIGINT AS units, sum(total_sum)::DECIMAL(28, 5) AS revenue
    FROM fct_product_sales
    JOIN finished_orders USING (order_key)
    WHERE order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT
    sold.restaurant_id,
    month_start,
    (row_number() OVER (menu ORDER BY revenue DESC, product_id))::INTEGER AS place,
    product_id, product_name, units, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER menu, 0)::DOUBLE AS revenue_share
FROM sold
JOIN known_products USING (product_id)
WINDOW menu AS (PARTITION BY sold.restaurant_id, month_start)
QUALIFY place <= 5
