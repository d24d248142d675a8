WITH RECURSIVE ids AS (SELECT DISTINCT id, load_id FROM @accepted), links AS (
    SELECT DISTINCT one.load_id, other.load_id AS linked
    FROM ids AS one JOIN ids AS other USING (id)
), reached AS (
    SELECT load_id, load_id AS origin FROM ids
    UNION
    SELECT linked, origin FROM reached JOIN links USING (load_id)
), grouped AS (
    SELECT load_id, min(origin) AS group_id FROM reached GROUP BY load_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY load_id) AS merge_position
FROM grouped
