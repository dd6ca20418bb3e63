SELECT _id AS id, name
FROM courier_feed
WHERE _id IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, name DESC) = 1
