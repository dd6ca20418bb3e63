SELECT *, event_ts::DATE AS event_date
FROM stg_bonus_events
