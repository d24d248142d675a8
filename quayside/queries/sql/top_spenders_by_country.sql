WITH totals AS (
    SELECT country, user_id, count(*) AS n_purchases, sum(amount::VARCHAR::DECIMAL(28, 2)) AS total
    FROM @flattened(parent_events)
    WHERE event_type = 'purchase' AND country NOTNULL AND user_id NOTNULL AND amount NOTNULL
    GROUP BY ALL
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY total DESC, user_id))::INTEGER
           AS spend_rank,
       user_id, n_purchases, total::DOUBLE AS total_amount
FROM totals
QUALIFY spend_rank <= 10
