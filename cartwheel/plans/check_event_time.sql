-- Event times that are NULL, after 2026-02-07 or before 2025-01-01.
SELECT event_id, event_at, CASE WHEN event_at IS NULL THEN 'null'
                                 WHEN event_at > TIMESTAMP '2026-02-07 00:00:00' THEN 'future' ELSE 'too_old' END AS reason
FROM staged_events
WHERE event_at IS NULL OR event_at > TIMESTAMP '2026-02-07 00:00:00' OR event_at < TIMESTAMP '2025-01-01 00:00:00'
