SELECT
    job, row_key, sub_key,
    if(held.ts IS NULL, 'missing', 'stale') AS finding,
    held.ts AS stored_ts,
    whole.ts AS repaired_ts
FROM ({staged_versions}) AS whole
LEFT JOIN staged_without_late_week AS held USING (job, row_key, sub_key)
WHERE (held.ts, held.content) IS DISTINCT FROM (whole.ts, whole.content)
