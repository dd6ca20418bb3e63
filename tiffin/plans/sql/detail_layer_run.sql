SELECT *
FROM (VALUES
    ('dm_users', (SELECT count(*) FROM stg_users), (SELECT count(*) FROM known_users)),
    ('dm_restaurants', (SELECT count(*) FROM latest_restaurants), (SELECT count(*) FROM known_restaurants)),
    ('dm_timestamps', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM known_timestamps)),
    ('dm_couriers', (SELECT count(*) FROM stg_couriers), (SELECT count(*) FROM known_couriers)),
    ('dm_deliveries', (SELECT count(*) FROM stg_deliveries), (SELECT count(*) FROM known_deliveries)),
    ('dm_products', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM known_products)),
    ('dm_orders', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM known_orders)),
    ('fct_product_sales', (SELECT count(*) FROM stg_bonus_events), (SELECT count(*) FROM fct_product_sales))
) AS loads (job, staged_rows, rows_stored)
