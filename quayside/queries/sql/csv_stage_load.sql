SELECT upload_id, line_no, texts[1] AS id, texts[2] AS name, texts[3] AS country,
       texts[4] AS event_type, texts[5] AS event_date, texts[6] AS event_metadata
FROM (
    SELECT *, [IF(field IN ('', 'NULL', 'null'), NULL, field) FOR field IN fields] AS texts
    FROM @csv_fields(event_lines)
    WHERE line_no <> 1 AND len(fields) = 6
)
