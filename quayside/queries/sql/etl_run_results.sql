WITH sent AS (
    SELECT upload_id, id, bool_or(is_bad) OVER (PARTITION BY upload_id) AS fails
    FROM @typed(@csv_stage_load)
), ids AS (
    SELECT upload_id, id, count(*) AS n_sent,
           (SELECT count(*) FROM parent_events AS held WHERE held.id = sent.id) AS n_held,
           upload_id = min(upload_id) OVER (PARTITION BY id) AS is_first
    FROM sent
    WHERE NOT fails
    GROUP BY upload_id, id
), changes AS (
    SELECT upload_id,
           sum(IF(id IS NULL, n_sent, (n_held = 0 AND is_first)::BIGINT)) AS n_inserted,
           sum(IF(id IS NULL OR is_first, n_held, greatest(n_held, 1))) AS n_updated
    FROM ids
    GROUP BY upload_id
), staged AS (
    SELECT upload_id, fails, count(*) AS n_staged FROM sent GROUP BY ALL
)
SELECT upload_id, IF(fails, 'error', 'success') AS status, coalesce(n_staged, 0) AS rows_staged,
       coalesce(n_inserted, 0)::BIGINT AS inserted, coalesce(n_updated, 0)::BIGINT AS updated,
       (SELECT count(*) FROM parent_events)
           + (sum(inserted) OVER (ORDER BY upload_id))::BIGINT AS total_rows
FROM (SELECT DISTINCT upload_id FROM event_lines)
LEFT JOIN staged USING (upload_id)
LEFT JOIN changes USING (upload_id)
