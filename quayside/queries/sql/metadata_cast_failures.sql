WITH members AS (
    SELECT id, TRY_CAST(event_metadata AS JSON) AS document,
           unnest(['user_id', 'session_duration', 'amount']) AS member,
           unnest([user_id, session_duration, amount]) AS converted
    FROM @flattened(parent_events)
)
SELECT member,
       CASE json_type(document, '$.' || member)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS n_rows, min(id) AS example_id
FROM members
WHERE converted IS NULL AND json_type(document, '$.' || member) <> 'NULL'
GROUP BY ALL
