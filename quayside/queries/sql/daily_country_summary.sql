SELECT event_date, country, count(*) AS n_events,
       count(*) FILTER (event_type = 'signup') AS n_signups,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       count(DISTINCT user_id) AS n_users,
       sum(amount) FILTER (event_type = 'purchase') AS revenue,
       avg(session_duration) FILTER (event_type = 'signup') AS avg_session_duration
FROM @flattened(parent_events)
GROUP BY ALL
