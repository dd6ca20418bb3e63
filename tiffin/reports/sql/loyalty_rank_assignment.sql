WITH accounts AS (
    SELECT id AS account_id, order_user_id AS user_id, coalesce(sum(total_sum), 0)::DECIMAL(28, 5) AS spend
    FROM stg_bonus_users
    LEFT JOIN order_totals AS totals ON totals.user_id = order_user_id
    GROUP BY id, order_user_id
)
SELECT accounts.*, id AS rank_id, name AS rank_name, bonus_percent
FROM accounts
LEFT JOIN stg_bonus_ranks ON min_payment_threshold <= spend
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY min_payment_threshold DESC, id DESC) = 1
