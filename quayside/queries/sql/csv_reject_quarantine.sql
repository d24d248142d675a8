SELECT upload_id, line_no, line,
       CASE WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) < 6 THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason,
       len(fields)::INTEGER AS n_fields
FROM @csv_fields(event_lines)
WHERE line_no <> 1 AND line <> '' AND len(fields) IS DISTINCT FROM 6
