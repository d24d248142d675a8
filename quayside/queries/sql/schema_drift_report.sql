WITH named AS (
    SELECT table_name, file_id, upper(replace(column_name, 'ß', 'ss')) AS column_name,
           min(position) AS position, arg_min(column_type, position) AS column_type
    FROM @schema_detect_files
    GROUP BY 1, 2, 3
), first_files AS (
    SELECT table_name, column_name, position AS first_position, column_type AS first_type
    FROM named
    QUALIFY file_id = min(file_id) OVER (PARTITION BY table_name)
), expected AS (
    SELECT *
    FROM first_files JOIN (SELECT DISTINCT table_name, file_id FROM named) USING (table_name)
)
SELECT table_name, file_id, column_name,
       unnest(list_distinct([
           IF(first_position IS NULL, 'added', NULL),
           IF(position IS NULL, 'missing', NULL),
           IF(position <> first_position, 'moved', NULL),
           IF(column_type <> first_type, 'retyped', NULL)])) AS change,
       first_position, first_type, position, column_type
FROM expected FULL JOIN named USING (table_name, file_id, column_name)
