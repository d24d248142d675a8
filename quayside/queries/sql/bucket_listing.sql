WITH listed AS (SELECT *, unnest(['', 'archive/', 'logs/']) AS prefix FROM @current_objects)
SELECT prefix,
       prefix || regexp_extract(object_name[len(prefix) + 1:], '^[^/]*/?') AS entry,
       contains(object_name[len(prefix) + 1:], '/') AS is_folder,
       count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS total_bytes,
       max(uploaded_at) AS last_modified
FROM listed
WHERE starts_with(object_name, prefix)
GROUP BY ALL
