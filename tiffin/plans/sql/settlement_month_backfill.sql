SELECT * FROM settlement_report WHERE settlement_date BETWEEN '2025-01-01' AND '2025-01-31'
UNION ALL
SELECT * FROM settlements_at_payday WHERE settlement_date NOT BETWEEN '2025-01-01' AND '2025-01-31'
