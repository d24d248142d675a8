-- Counts the outcomes of the type tests, grouped by all columns other than the value.
SELECT * EXCLUDE (value, text, is_json, is_iso, is_us, is_eu, is_timestamp, is_number, is_whole),
       count(value) AS n_values,
       count(*) FILTER (is_json) AS n_json,
       count(*) FILTER (is_iso) AS n_iso,
       count(*) FILTER (is_us) AS n_us,
       count(*) FILTER (is_eu) AS n_eu,
       count(*) FILTER (is_timestamp) AS n_timestamp,
       count(*) FILTER (is_number) AS n_number,
       count(*) FILTER (is_whole) AS n_whole
FROM @tested
GROUP BY ALL
