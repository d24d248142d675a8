-- The last accepted row of each id, and all without an id.
SELECT *
FROM @accepted
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY load_id DESC, line_no DESC) = 1
