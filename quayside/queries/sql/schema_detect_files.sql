WITH cells AS (
    SELECT table_name, file_id, position, column_name, value
    FROM @header_columns NATURAL LEFT JOIN @csv_scan_cells
)
SELECT table_name, file_id, position, column_name, column_type FROM @detected(cells)
