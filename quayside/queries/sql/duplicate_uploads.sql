WITH contents AS (
    SELECT upload_id, list(line ORDER BY line_no) AS content
    FROM event_lines
    WHERE line_no <> 1 AND line <> ''
    GROUP BY upload_id
)
SELECT upload_id, min(upload_id) OVER (PARTITION BY content) AS original_upload_id,
       len(content) AS n_lines
FROM contents
QUALIFY upload_id > original_upload_id
