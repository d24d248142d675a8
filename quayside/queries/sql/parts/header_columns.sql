-- One row per feed file and column of its header.
SELECT table_name, file_id, len(fields) AS width,
       generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS column_name
FROM @csv_fields(feed_lines)
WHERE line_no = 1 AND line <> ''
