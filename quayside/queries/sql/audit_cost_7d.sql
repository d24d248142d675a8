SELECT query_tag, count(*) AS query_count,
       round(sum(total_elapsed_time) / 600) / 100 AS total_minutes
FROM query_history
WHERE query_tag = 'event_etl' AND start_time > TIMESTAMP '2025-03-01' - INTERVAL 7 DAYS
GROUP BY query_tag
