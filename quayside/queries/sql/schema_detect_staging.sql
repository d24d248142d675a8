WITH cells AS (
    SELECT column_name,
           CASE WHEN written NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN written END AS value
    FROM staging_events UNPIVOT INCLUDE NULLS (
        written FOR column_name IN (id, name, country, event_type, event_date, event_metadata))
)
SELECT column_name, column_type, n_values,
       n_json / nullif(n_values, 0) AS json_share,
       greatest(n_iso, n_us, n_eu) / nullif(n_values, 0) AS date_share,
       n_number / nullif(n_values, 0) AS number_share,
       n_whole / nullif(n_values, 0) AS whole_share
FROM @detected(cells)
