SELECT *, value > 0 AS ok
FROM (
    SELECT unnest(['row_count', 'row_count', 'row_count', 'non_null_json', 'sample_rows'])
               AS check_name,
           unnest(['PARENT_EVENTS', 'GERMANY_EVENTS', 'RECENT_SIGNUPS', 'PARENT_EVENTS',
                   'PARENT_EVENTS']) AS subject,
           unnest([count(*), count(*) FILTER (country = 'DE'),
                   count(*) FILTER (event_type = 'signup'),
                   count(TRY_CAST(event_metadata AS JSON)), least(count(*), 3)]) AS value
    FROM parent_events
)
