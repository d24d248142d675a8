SELECT query_id, query_text, start_time, total_elapsed_time / 1000 AS seconds
FROM query_history
WHERE query_tag = 'event_etl'
ORDER BY start_time DESC, query_id DESC
LIMIT 10
