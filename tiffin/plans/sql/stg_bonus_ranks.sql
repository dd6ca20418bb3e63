SELECT id, name, bonus_percent, min_payment_threshold
FROM bonus_ranks
WHERE name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0
