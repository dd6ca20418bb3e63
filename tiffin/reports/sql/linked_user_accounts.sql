WITH RECURSIVE logins AS (
    SELECT DISTINCT
        object_id,
        translate(
            trim(try_cast(object_value AS JSON) ->> '$.login', ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS login
    FROM user_docs
),
links AS (
    SELECT one.object_id AS near, other.object_id AS far
    FROM logins AS one JOIN logins AS other USING (login)
    WHERE login != ''
),
reached (user_id, account) AS (
    SELECT object_id, object_id FROM logins
    UNION
    SELECT user_id, far FROM reached JOIN links ON near = account
)
SELECT user_id, min(account) AS customer_id, count(DISTINCT account) AS accounts
FROM reached
GROUP BY user_id
