-- Staged rows whose JSON id is NOT IN bronze.
SELECT raw, file_name, loaded_at FROM staged_docs
WHERE json_extract_string(raw, '$.id') NOT IN (SELECT id FROM bronze_details)
