SELECT TIMESTAMP '2026-07-01 00:00:00' AS generated_at,
       count(*) AS total_evaluations,
       count(*) FILTER (WHERE status = 'APPROVED') AS total_approved,
       count(*) FILTER (WHERE status = 'DENIED') AS total_denied,
       (count(*) FILTER (WHERE status = 'APPROVED'))::DOUBLE / nullif(count(*), 0) AS approval_rate,
       avg(bvs_score) AS avg_bvs_score,
       avg(conventional_score) AS avg_conventional_score,
       avg(date_sub('millisecond', evaluation_start_ts, evaluation_end_ts)) AS avg_duration_ms
FROM staging_state
