-- Landed files loaded in their current version, pending, and the last staging load.
WITH log AS (SELECT * FROM load_log WHERE table_name = 'customer_details_json_stage')
SELECT
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM log WHERE log.file_name = l.path AND log.file_modified = l.modification_time)) AS files_loaded,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM log WHERE log.file_name = l.path AND log.file_modified = l.modification_time)) AS files_pending,
    (SELECT max(last_load_time) FROM log) AS last_load_time
FROM landed_objects AS l
