-- Adds the column type to the counted outcomes of the type tests.
SELECT *,
       CASE WHEN n_values = 0 THEN 'VARCHAR'
            WHEN 5 * n_json >= 4 * n_values THEN 'VARIANT'
            WHEN 5 * greatest(n_iso, n_us, n_eu) >= 4 * n_values THEN 'DATE'
            WHEN n_timestamp = n_values THEN 'DATE'
            WHEN n_whole = n_values THEN 'INTEGER'
            WHEN n_number = n_values THEN 'FLOAT'
            ELSE 'VARCHAR' END AS column_type
FROM @counted
