SELECT retailer_category_id, count(*) AS evaluations,
       count(*) FILTER (WHERE status = 'APPROVED') AS approved,
       (count(*) FILTER (WHERE status = 'APPROVED'))::DOUBLE / count(*) AS approval_rate,
       avg(bvs_score) AS avg_bvs_score
FROM staging_state
GROUP BY ALL
