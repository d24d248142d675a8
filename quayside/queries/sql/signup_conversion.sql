WITH events AS (
    SELECT *, min(event_date) FILTER (event_type = 'signup') OVER (PARTITION BY user_id)
                  AS signup_date
    FROM @flattened(parent_events)
    WHERE user_id IS NOT NULL
)
SELECT signup_date, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (
           event_type = 'purchase' AND event_date - signup_date BETWEEN 0 AND 7) AS n_converted,
       n_converted / n_users AS conversion_rate
FROM events
WHERE signup_date IS NOT NULL
GROUP BY signup_date
