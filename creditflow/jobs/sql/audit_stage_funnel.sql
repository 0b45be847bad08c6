SELECT CAST(created_at AS DATE) AS audit_date, stage, status,
       count(*) AS rows, count(DISTINCT event_id) AS distinct_events
FROM audit_log
GROUP BY ALL
