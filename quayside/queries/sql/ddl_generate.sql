SELECT table_name, file_id, count(*)::INTEGER AS n_columns,
       'CREATE TABLE IF NOT EXISTS STAGING_DB.PUBLIC.' || table_name || e' (\n'
       || string_agg('    "' || upper(replace(column_name, 'ß', 'ss')) || '" ' || column_type,
                     e',\n' ORDER BY position)
       || e'\n)' AS ddl
FROM @schema_detect_files
GROUP BY table_name, file_id
QUALIFY file_id = min(file_id) OVER (PARTITION BY table_name)
