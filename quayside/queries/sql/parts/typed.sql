-- Converts staged text, and tells whether the id is unreadable.
SELECT * EXCLUDE (id, event_date, event_metadata, number, day),
       IF(number = trunc(number), TRY_CAST(number AS BIGINT), NULL) AS id,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d([ T].*)?')
                THEN try_strptime(day[:10], '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
            WHEN regexp_full_match(day, '\d\d-\d\d-\d{4}') THEN try_strptime(day, '%d-%m-%Y')
       END::DATE AS event_date,
       IF(json_valid(event_metadata)
          AND NOT regexp_matches(
              regexp_replace(event_metadata, '"([^"\\]|\\.)*"', '""', 'g'),
              '(?i)nan|inf|,\s*[\]}]'),
          event_metadata, NULL) AS event_metadata,
       staged.id IS NOT NULL
           AND IF(number = trunc(number), TRY_CAST(number AS BIGINT), NULL) IS NULL AS is_bad
FROM (
    SELECT *,
           trim(event_date, ' ') AS day,
           IF(regexp_full_match(trim(id, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              TRY_CAST(trim(id, ' ') AS DECIMAL(38, 18)), NULL) AS number
    FROM $rows
) AS staged
