-- Staged payment events with their payload as JSON, null if it is no well-formed object.
SELECT event_id, event_ts, doc, doc ->> '$.order_id' AS order_key
FROM (
    SELECT
        id AS event_id,
        event_ts,
        CASE WHEN json_type(try_cast(event_value AS JSON)) = 'OBJECT' THEN try_cast(event_value AS JSON) END AS doc
    FROM stg_bonus_events
    WHERE event_type = 'bonus_transaction'
)
