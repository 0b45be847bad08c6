SELECT audit_id, event_id, entity_id, event_type, status, stage, message, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id, entity_id, event_type, status, stage
    ORDER BY created_at, audit_id) AS rn
  FROM audit_log)
WHERE rn = 1
