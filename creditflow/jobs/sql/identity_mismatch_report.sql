SELECT issuer_id, count(*) AS rows,
       count(*) FILTER (WHERE document IS DISTINCT FROM borrower_cpf) AS doc_mismatch,
       count(*) FILTER (WHERE issuer_id IS DISTINCT FROM retailer_issuer_id) AS issuer_mismatch
FROM staging_state
GROUP BY ALL
