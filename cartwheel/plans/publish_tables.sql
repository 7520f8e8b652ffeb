-- The published staging table holds exactly the stored rows.
SELECT * FROM staged_events
