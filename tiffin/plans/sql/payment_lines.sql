WITH elements AS (
    SELECT event_id, event_ts, order_key, json_extract(doc, '$.user_id') AS account,
        unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS position
    FROM (SELECT *, json_extract(doc, '$.product_payments[*]') AS lines FROM payment_events)
),
-- The four amounts, in units of the fifth place.
scaled AS (
    SELECT *, [
        CASE WHEN regexp_full_match(written, '-?\d.*|"-?\d+(\.\d+)?"')
            THEN try_cast(trim(written, '"') AS DECIMAL(30, 15)) * 100000::DECIMAL(6, 0)
        END
        FOR written IN json_extract(line, ['$.price', '$.product_cost', '$.bonus_payment', '$.bonus_grant'])
    ] AS units
    FROM elements
),
-- Half to even: a tie goes towards zero if the whole number on that side is even.
rounded AS (
    SELECT *, [
        try_cast(CASE WHEN abs(x) % 2 = 0.5 THEN trunc(x) ELSE round(x) END::DECIMAL(25, 0) * 0.00001 AS DECIMAL(19, 5))
        FOR x IN units
    ] AS amounts
    FROM scaled
)
SELECT
    event_id,
    position::INTEGER AS position,
    event_ts,
    order_key,
    CASE WHEN regexp_full_match(account, '-?\d+') THEN try_cast(account::VARCHAR AS BIGINT) END AS account_id,
    line ->> '$.product_id' AS product_id,
    CASE WHEN regexp_full_match(json_extract(line, '$.quantity'), '-?\d+')
        THEN try_cast(line ->> '$.quantity' AS INTEGER)
    END AS quantity,
    amounts[1] AS price,
    amounts[2] AS product_cost,
    amounts[3] AS bonus_payment,
    amounts[4] AS bonus_grant
FROM rounded
