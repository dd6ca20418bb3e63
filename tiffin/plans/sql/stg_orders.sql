SELECT object_id, update_ts, object_value
FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) = 1
