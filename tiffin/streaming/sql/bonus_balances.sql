WITH counted AS (
    SELECT *
    FROM payment_lines
    WHERE COLUMNS(['account_id', 'order_key', 'product_id', 'bonus_payment', 'bonus_grant']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, order_key, product_id ORDER BY event_id DESC, position DESC) = 1
)
SELECT
    account_id,
    count(DISTINCT order_key) AS orders,
    sum(bonus_grant)::DECIMAL(28, 5) AS granted,
    sum(bonus_payment)::DECIMAL(28, 5) AS spent,
    (granted - spent)::DECIMAL(28, 5) AS balance,
    max(event_id) AS last_event_id
FROM counted
GROUP BY account_id
