SELECT 'PARENT_EVENTS' AS table_name, 'EVENT_METADATA' AS column_name, count(*) AS total_rows,
       count(document) AS non_null_json,
       count(*) FILTER (json_exists(document, '$.user_id')) AS has_user_id,
       non_null_json > 0 AS valid
FROM (SELECT TRY_CAST(event_metadata AS JSON) AS document FROM parent_events)
