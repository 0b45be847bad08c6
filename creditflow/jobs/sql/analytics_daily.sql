SELECT CAST(update_timestamp AS DATE) AS reference_date, issuer_id, store_state, store_city, status,
       count(*) AS total_evaluations,
       count(*) FILTER (WHERE status = 'APPROVED') AS total_approved,
       count(*) FILTER (WHERE status = 'DENIED') AS total_denied,
       avg(bvs_score) AS avg_bvs_score,
       avg(conventional_score) AS avg_conventional_score,
       avg(date_sub('millisecond', evaluation_start_ts, evaluation_end_ts)) AS avg_duration_ms
FROM staging_state
GROUP BY ALL
