SELECT *, order_key IN (SELECT order_key FROM finished_orders) AS resolved
FROM held_at_payday
