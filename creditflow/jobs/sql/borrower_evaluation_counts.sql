SELECT document, count(*) AS evaluations,
       count(*) FILTER (WHERE status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE status = 'DENIED') AS denied,
       count(DISTINCT issuer_id) AS issuers,
       max(update_timestamp) AS last_update
FROM staging_state
WHERE document IS NOT NULL
GROUP BY ALL
