WITH events AS (
    SELECT *, true AS is_before FROM parent_events UNION ALL SELECT *, false FROM @merged
), sightings AS (
    SELECT id, is_before, unnest(['GERMANY_EVENTS', 'RECENT_SIGNUPS']) AS view_name,
           unnest([country = 'DE', event_type = 'signup']) AS is_shown
    FROM events
), ids AS (
    SELECT view_name, id, count(*) FILTER (is_shown AND is_before) AS n_before,
           count(*) FILTER (is_shown AND NOT is_before) AS n_after
    FROM sightings
    GROUP BY ALL
)
SELECT view_name, sum(n_before)::BIGINT AS rows_before, sum(n_after)::BIGINT AS rows_after,
       count(id) FILTER (n_before = 0 AND n_after > 0) AS ids_entered,
       count(id) FILTER (n_before > 0 AND n_after = 0) AS ids_left
FROM ids
GROUP BY view_name
