WITH erased AS (
    SELECT id, load_id,
           unnest(list_distinct([
               IF(held.name NOTNULL AND sent.name ISNULL, 'name', NULL),
               IF(held.country NOTNULL AND sent.country ISNULL, 'country', NULL),
               IF(held.event_type NOTNULL AND sent.event_type ISNULL, 'event_type', NULL),
               IF(held.event_date NOTNULL AND sent.event_date ISNULL, 'event_date', NULL),
               IF(held.user_id NOTNULL AND sent.user_id ISNULL, 'user_id', NULL),
               IF(held.session_duration NOTNULL AND sent.session_duration ISNULL,
                  'session_duration', NULL),
               IF(held.amount NOTNULL AND sent.amount ISNULL, 'amount', NULL)])) AS field
    FROM @flattened(parent_events) AS held JOIN @flattened(@winners) AS sent USING (id)
)
SELECT load_id, field, count(*) AS n_erased, min(id) AS example_id FROM erased GROUP BY ALL
