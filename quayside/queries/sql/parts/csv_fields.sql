-- Adds the unquoted fields of each line; null if it is badly quoted.
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN
           [IF(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
       END AS fields
FROM $rows
