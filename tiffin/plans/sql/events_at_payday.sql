SELECT * FROM main.bonus_outbox
WHERE id <= (SELECT max(id) FROM main.bonus_outbox WHERE event_ts < '2025-02-10')
