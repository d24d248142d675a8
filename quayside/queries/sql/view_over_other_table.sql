SELECT * EXCLUDE (k)
FROM (SELECT *, json_extract(TRY_CAST(props AS JSON), '$.k')::VARCHAR AS k FROM events)
WHERE event_type = 'purchase'
  AND regexp_full_match(k, '-?\d.*|"-?\d+(\.\d+)?"')
  AND TRY_CAST(trim(k, '"') AS DOUBLE) > 50
