SELECT
    event_id,
    position,
    line.product_id,
    price AS charged_price,
    product_price AS list_price,
    (price - product_price)::DECIMAL(20, 5) AS difference
FROM payment_lines AS line
LEFT JOIN product_price_history AS listed
    ON listed.product_id = line.product_id AND active_from <= event_ts AND event_ts < active_to
