WITH purchases AS (
    SELECT restaurant_id, order_key, product_id, count(DISTINCT order_key) OVER (PARTITION BY restaurant_id) AS total
    FROM fct_product_sales
    JOIN finished_orders USING (order_key)
    WHERE order_status = 'CLOSED'
),
singles AS (
    SELECT * FROM purchases
    QUALIFY count(*) OVER (PARTITION BY restaurant_id, product_id) * 50 >= greatest(total, 250)
),
pairs AS (
    SELECT head.restaurant_id, head.order_key, head.total, [head.product_id, tail.product_id] AS products
    FROM singles AS head JOIN singles AS tail ON tail.order_key = head.order_key AND tail.product_id > head.product_id
    QUALIFY count(*) OVER (PARTITION BY head.restaurant_id, products) * 50 >= greatest(head.total, 250)
),
triples AS (
    SELECT head.restaurant_id, head.order_key, head.total, list_append(products, product_id) AS products
    FROM pairs AS head JOIN singles AS tail ON tail.order_key = head.order_key AND product_id > products[2]
),
fours AS (
    SELECT head.restaurant_id, head.order_key, head.total, list_append(products, product_id) AS products
    FROM triples AS head JOIN singles AS tail ON tail.order_key = head.order_key AND product_id > products[3]
)
SELECT
    restaurant_id,
    array_to_string(products, ',') AS product_ids,
    len(products)::INTEGER AS set_size,
    count(*) AS baskets,
    count(*) / total AS support
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM fours)
GROUP BY restaurant_id, products, total
HAVING baskets >= 5 AND baskets * 50 >= total
