-- The staged restaurants without their JSON text, whose spelling is free.
SELECT _id AS object_id, update_ts, name, len(menu)::INTEGER AS menu_size
FROM restaurant_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (
    PARTITION BY _id ORDER BY update_ts DESC, name DESC NULLS LAST, len(menu) DESC NULLS LAST
) = 1
