-- Landed files whose current version was never logged for staging and that parse as JSON.
SELECT content AS raw, path AS file_name FROM landed_objects AS l
WHERE json_valid(content)
  AND NOT EXISTS (SELECT 1 FROM load_log AS g WHERE g.table_name = 'customer_details_json_stage' AND g.file_name = l.path AND g.file_modified = l.modification_time)
