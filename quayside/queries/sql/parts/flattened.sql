-- Adds the three metadata members as numbers, and the duration before it is rounded.
SELECT * EXCLUDE (numbers),
       TRY_CAST(round(TRY_CAST(numbers[1] AS DECIMAL(38, 12))) AS BIGINT) AS user_id,
       TRY_CAST(round(TRY_CAST(numbers[2] AS DECIMAL(38, 12))) AS BIGINT) AS session_duration,
       numbers[2]::DOUBLE AS exact_duration,
       numbers[3]::DOUBLE AS amount
FROM (
    SELECT *,
           [IF(regexp_full_match(member::VARCHAR, '-?\d.*|"-?\d+(\.\d+)?"'),
               trim(member::VARCHAR, '"'), NULL)
            FOR member IN json_extract(
                TRY_CAST(event_metadata AS JSON), ['$.user_id', '$.session_duration', '$.amount'])
           ] AS numbers
    FROM $rows
)
