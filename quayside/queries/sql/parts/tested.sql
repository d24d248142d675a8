-- Adds the outcome of each type test on a value.
SELECT *,
       text[1] IN ('{', '[') AND json_valid(text)
           AND NOT regexp_matches(
               regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) AS is_json,
       regexp_full_match(text, '\d{4}-\d\d-\d\d') AS is_iso,
       regexp_full_match(text, '\d\d/\d\d/\d{4}') AS is_us,
       regexp_full_match(text, '\d\d-\d\d-\d{4}') AS is_eu,
       regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
           AND try_strptime(text[:10], '%Y-%m-%d') IS NOT NULL AS is_timestamp,
       regexp_full_match(text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf)') AS is_number,
       is_number AND TRY_CAST(text AS DECIMAL(38, 18))
           = TRY_CAST(TRY_CAST(text AS DECIMAL(38, 18)) AS BIGINT) AS is_whole
FROM (SELECT *, regexp_replace(value, '^[\s\v]+|[\s\v]+$', '', 'g') AS text FROM $rows)
