-- The restaurant dimension without its surrogate id.
SELECT object_id AS restaurant_id, name AS restaurant_name, update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM latest_restaurants
WHERE name IS NOT NULL
