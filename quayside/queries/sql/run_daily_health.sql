WITH runs AS (
    SELECT *, started_at::DATE AS day, count(*) OVER (PARTITION BY day, status, error) AS n_alike
    FROM @run_log_read
)
SELECT day, count(*) AS n_runs, count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'error') AS n_errors, count(DISTINCT file) AS n_files,
       coalesce(sum(rows_staged) FILTER (status = 'success'), 0)::BIGINT AS rows_staged,
       sum(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS run_seconds,
       arg_min(error, (-n_alike, error)) FILTER (status = 'error') AS top_error
FROM runs
GROUP BY day
