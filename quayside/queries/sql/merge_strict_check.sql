WITH sent AS (
    SELECT *, count(id) OVER (PARTITION BY load_id, id) > 1 AS repeats,
           id IN (SELECT id FROM parent_events) AS is_stored
    FROM @typed(staging_events)
)
SELECT load_id, count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad_ids,
       min(line_no) FILTER (is_bad) AS first_bad_line,
       count(DISTINCT id) FILTER (repeats) AS n_repeated_ids,
       count(DISTINCT id) FILTER (repeats AND is_stored) AS n_ambiguous_ids,
       CASE WHEN n_bad_ids > 0 THEN 'bad_id' WHEN n_ambiguous_ids > 0 THEN 'ambiguous'
            ELSE 'ok' END AS verdict
FROM sent
GROUP BY load_id
