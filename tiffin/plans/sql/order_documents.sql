-- Staged orders with their text as JSON, null if it is no well-formed object.
SELECT
    object_id AS order_key,
    update_ts,
    CASE WHEN json_type(try_cast(object_value AS JSON)) = 'OBJECT' THEN try_cast(object_value AS JSON) END AS doc
FROM stg_orders
