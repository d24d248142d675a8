-- The typed rows of the staged loads that have no unreadable id.
SELECT * FROM @typed(staging_events) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY load_id)
