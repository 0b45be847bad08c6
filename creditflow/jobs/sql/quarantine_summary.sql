SELECT CAST(quarantined_at AS DATE) AS quarantine_date, error_stage, error_message,
       count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT payload) AS distinct_payloads
FROM quarantine_log
GROUP BY ALL
