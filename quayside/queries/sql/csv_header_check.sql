WITH files AS (
    SELECT upload_id,
           nullif(regexp_replace(max(line) FILTER (line_no = 1), '^\x{FEFF}', ''), '') AS line,
           count(*) FILTER (line_no <> 1 AND line <> '') AS n_data_lines
    FROM event_lines
    GROUP BY upload_id
), headers AS (
    SELECT *,
           [lower(trim(field, ' ')) FOR field IN fields] AS found,
           ['id', 'name', 'country', 'event_type', 'event_date', 'event_metadata'] AS expected
    FROM @csv_fields(files)
)
SELECT upload_id,
       CASE WHEN found IS NULL THEN 'unreadable'
            WHEN len(found) <> 6 THEN 'other_width'
            WHEN found = expected THEN 'ok'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'other_names' END AS verdict,
       len(found)::INTEGER AS n_fields,
       n_data_lines
FROM headers
