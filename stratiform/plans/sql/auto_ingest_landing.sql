-- Landed files never logged for staging that parse as JSON.
SELECT content AS raw, path AS file_name FROM landed_objects
WHERE json_valid(content)
  AND path NOT IN (SELECT file_name FROM load_log WHERE table_name = 'customer_details_json_stage')
