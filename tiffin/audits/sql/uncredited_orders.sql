SELECT
    order_key, totals.restaurant_id, placed.courier_id, totals.order_ts, total_sum,
    CASE WHEN order_key NOT IN (SELECT order_id FROM stg_deliveries) THEN 'no_delivery'
         WHEN delivery_id IS NULL THEN 'rate_out_of_range'
         WHEN placed.courier_id IS NULL THEN 'unknown_courier'
         ELSE months.reason END AS reason
FROM order_totals AS totals
JOIN known_orders AS placed USING (order_key)
LEFT JOIN courier_months AS months
    ON grain = 'order'
    AND months.courier_id = placed.courier_id
    AND settlement_year = year(totals.order_ts)
    AND settlement_month = month(totals.order_ts)
WHERE delivery_id IS NULL OR placed.courier_id IS NULL OR months.reason IS NOT NULL
