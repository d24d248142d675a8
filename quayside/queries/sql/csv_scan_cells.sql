SELECT table_name, file_id, line_no, position, column_name,
       CASE WHEN fields[position] NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ) THEN fields[position] END AS value
FROM @csv_fields(feed_lines) JOIN @header_columns USING (table_name, file_id)
WHERE line_no <> 1 AND line <> '' AND len(fields) <= width
