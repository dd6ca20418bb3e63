SELECT courier_id, settlement_year, settlement_month, reason, orders_count, revenue
FROM courier_months
WHERE grain = 'order' AND reason IS NOT NULL
