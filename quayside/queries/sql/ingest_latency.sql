WITH landed AS (
    SELECT object_name, min(uploaded_at) AS first_uploaded_at
    FROM bucket_uploads
    WHERE regexp_full_match(object_name, '[^/]*\.csv')
    GROUP BY object_name
)
SELECT object_name, first_uploaded_at, min(completed_at) AS loaded_at,
       (epoch_us(coalesce(loaded_at, '2025-03-01')) - epoch_us(first_uploaded_at)) / 1e6
           AS wait_seconds,
       loaded_at IS NOT NULL AND wait_seconds <= 60 AS within_one_poll
FROM landed
LEFT JOIN @run_log_read
       ON file = object_name AND status = 'success' AND started_at >= first_uploaded_at
GROUP BY object_name, first_uploaded_at
