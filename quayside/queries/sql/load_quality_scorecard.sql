WITH written AS (
    SELECT *, event_date AS date_text, event_metadata AS json_text FROM staging_events
), converted AS (
    SELECT * FROM @typed(written)
)
SELECT load_id, count(*) AS n_rows, count(*) FILTER (id IS NULL AND NOT is_bad) AS n_null_ids,
       count(date_text) - count(event_date) AS n_bad_dates,
       count(json_text) - count(event_metadata) AS n_bad_json,
       count(*) - count(user_id) AS n_no_user,
       count(*) FILTER (event_date < staged_at::DATE - 7) AS n_late,
       count(*) FILTER (event_date > staged_at::DATE) AS n_future
FROM @flattened(converted)
GROUP BY load_id
