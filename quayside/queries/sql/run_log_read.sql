WITH documents AS (
    SELECT min(upload_id) AS upload_id,
           json_extract(TRY_CAST(body AS JSON), [
               '$.file', '$.status', '$.started_at', '$.completed_at', '$.error',
               '$.etl_result.rows_staged', '$.etl_result.merge_result.merge_result',
               '$.etl_result.merge_result.total_rows', '$.etl_result.duration_seconds']) AS members
    FROM run_logs
    GROUP BY body
), converted AS (
    SELECT upload_id, members,
           [IF(json_type(member) = 'VARCHAR', member ->> '$', NULL) FOR member IN members] AS texts,
           [IF(regexp_full_match(
                   text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
               TRY_CAST(text AS TIMESTAMP), NULL) FOR text IN texts] AS times,
           [IF(regexp_full_match(member::VARCHAR, '-?\d+'), TRY_CAST(member AS BIGINT), NULL)
            FOR member IN members] AS counts
    FROM documents
)
SELECT upload_id, texts[1] AS file, texts[2] AS status, times[3] AS started_at,
       times[4] AS completed_at, texts[5] AS error, counts[6] AS rows_staged, counts[7] AS inserted,
       counts[8] AS total_rows, TRY_CAST(members[9]::VARCHAR AS DOUBLE) AS duration_seconds
FROM converted
WHERE file NOTNULL AND status NOTNULL AND started_at NOTNULL AND completed_at NOTNULL
