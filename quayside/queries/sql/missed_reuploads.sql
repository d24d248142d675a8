WITH loads AS (
    SELECT file AS object_name, max(started_at) AS last_loaded_at
    FROM @run_log_read
    WHERE status = 'success'
    GROUP BY file
)
SELECT object_name, last_loaded_at, count(*) AS n_missed,
       arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id, max(uploaded_at) AS uploaded_at
FROM bucket_uploads JOIN processed_files USING (object_name) JOIN loads USING (object_name)
WHERE regexp_full_match(object_name, '[^/]*\.csv') AND uploaded_at > last_loaded_at
GROUP BY ALL
