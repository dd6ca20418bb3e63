SELECT * EXCLUDE (grain, revenue, tier, floor_applied, reason)
FROM courier_months
WHERE grain = 'order' AND reason IS NULL
