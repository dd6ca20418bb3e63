SELECT id, order_user_id
FROM bonus_users
WHERE order_user_id IS NOT NULL
