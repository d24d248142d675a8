WITH costs AS (
    SELECT start_time::DATE AS day, query_tag,
           coalesce(nullif(upper(regexp_extract(query_text, '^[\s\v]*([A-Za-z]+)', 1)), ''),
                    'OTHER') AS statement,
           count(*) AS query_count, sum(total_elapsed_time)::BIGINT AS total_ms,
           max(total_elapsed_time) AS max_ms
    FROM query_history
    GROUP BY ALL
)
SELECT *, total_ms / nullif(sum(total_ms) OVER (PARTITION BY day), 0) AS day_share FROM costs
