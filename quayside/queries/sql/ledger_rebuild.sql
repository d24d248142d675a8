WITH successes AS (
    SELECT file AS object_name, max(completed_at) AS last_success_at
    FROM @run_log_read
    WHERE status = 'success'
    GROUP BY file
)
SELECT object_name,
       CASE WHEN last_success_at IS NULL THEN 'ledger_only'
            WHEN processed_files.object_name IS NULL THEN 'log_only' ELSE 'both' END AS evidence,
       last_success_at,
       object_name IN (SELECT object_name FROM bucket_uploads) AS in_bucket
FROM processed_files FULL JOIN successes USING (object_name)
