-- Files, rows loaded and rejected, and failed files per UTC day and table.
SELECT
    CAST(timezone('UTC', last_load_time) AS DATE) AS day,
    table_name,
    count(*) AS files,
    sum(row_count) AS rows_loaded,
    sum(error_count) AS rows_rejected,
    count(*) FILTER (WHERE status = 'LOAD_FAILED') AS failed_files
FROM load_log
GROUP BY 1, 2
