WITH sent AS (SELECT id FROM @winners), merged AS (SELECT id FROM @merged), counts AS (
    SELECT count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) FILTER (id IS NULL) AS n_nulls,
           (SELECT count(*) FROM sent WHERE id IS NULL) AS n_nulls_sent
    FROM merged
)
SELECT 1 AS run_no, n_rows - (SELECT count(*) FROM parent_events) AS inserted,
       (SELECT count(*) FROM parent_events SEMI JOIN sent USING (id)) AS updated,
       n_rows AS total_rows, n_ids AS distinct_ids, n_nulls AS null_id_rows
FROM counts
UNION ALL
SELECT 2, n_nulls_sent, (SELECT count(*) FROM merged SEMI JOIN sent USING (id)),
       n_rows + n_nulls_sent, n_ids, n_nulls + n_nulls_sent
FROM counts
