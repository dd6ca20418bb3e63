-- The courier dimension without its surrogate id.
SELECT id AS courier_id, name AS courier_name
FROM stg_couriers
