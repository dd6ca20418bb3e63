SELECT
    line.*,
    product.product_id IS NOT NULL AS is_known,
    coalesce(active_from <= event_ts AND event_ts < active_to, false) AS is_matched,
    line.product_id IS NULL OR is_matched AND (
        quantity IS NULL OR price IS NULL OR product_cost IS NULL OR bonus_payment IS NULL OR bonus_grant IS NULL
    ) AS is_bad
FROM payment_lines AS line
LEFT JOIN known_products AS product ON product.product_id = line.product_id
