-- The event table after the staged loads have been merged.
WITH sent AS (SELECT id, name, country, event_type, event_date, event_metadata FROM @winners)
SELECT * FROM parent_events ANTI JOIN sent USING (id)
UNION ALL
SELECT sent.* FROM sent LEFT JOIN parent_events USING (id)
