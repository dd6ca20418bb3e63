-- The user dimension without its surrogate id.
SELECT object_id AS user_id, doc ->> '$.name' AS user_name, doc ->> '$.login' AS user_login
FROM (SELECT object_id, try_cast(object_value AS JSON) AS doc FROM stg_users)
WHERE user_name IS NOT NULL AND user_login IS NOT NULL
