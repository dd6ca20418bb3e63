-- Every raw delivery record, with its time parsed where that is possible.
SELECT
    *,
    CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(delivery_ts AS TIMESTAMP)
    END AS delivered_at
FROM delivery_feed
