SELECT id, count(*) AS n_rows,
       count(DISTINCT (name, country, event_type, event_date, event_metadata)) AS n_versions,
       CASE WHEN id IS NULL THEN 'null_id' WHEN n_versions = 1 THEN 'exact_repeat'
            ELSE 'conflict' END AS problem
FROM parent_events
GROUP BY id
HAVING id IS NULL OR n_rows > 1
