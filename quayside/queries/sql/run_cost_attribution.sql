SELECT upload_id, file, status, count(query_id) AS query_count,
       coalesce(sum(total_elapsed_time), 0)::BIGINT AS total_ms
FROM @run_log_read
LEFT JOIN (SELECT * FROM query_history WHERE query_tag = 'event_etl')
       ON start_time BETWEEN started_at AND completed_at
GROUP BY ALL
