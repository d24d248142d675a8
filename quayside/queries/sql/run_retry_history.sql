WITH runs AS (
    SELECT *, status = 'error' AS failed, row_number() OVER in_turn AS turn,
           bool_or(status = 'error') OVER in_turn AS has_failed
    FROM @run_log_read
    WINDOW in_turn AS (PARTITION BY file ORDER BY started_at, upload_id)
)
SELECT file, count(*) FILTER (failed) AS n_errors, min(started_at) AS first_error_at,
       arg_max_null(error, turn) FILTER (failed) AS last_error,
       arg_min(completed_at, turn) FILTER (status = 'success') AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_error_at)) / 1e6 AS seconds_to_recover,
       arg_max(failed, turn) AS still_failing
FROM runs
WHERE has_failed
GROUP BY file
