WITH sightings AS (
    SELECT user_id, unnest(map_entries(MAP {
        'US_EVENTS': country = 'US',
        'FR_EVENTS': country = 'FR',
        'ALL_PURCHASES': event_type = 'purchase',
        'ALL_SIGNUPS': event_type = 'signup',
        'RECENT_EVENTS': event_date >= '2025-01-05',
        'LONG_SESSIONS': exact_duration > 30,
        'DE_SIGNUPS': country = 'DE' AND event_type = 'signup',
        'US_HIGH_VALUE': country = 'US' AND amount > 50})) AS shown
    FROM @flattened(parent_events)
)
SELECT shown.key AS view_name, count(*) FILTER (shown.value) AS row_count,
       count(DISTINCT user_id) FILTER (shown.value) AS n_users
FROM sightings
GROUP BY ALL
