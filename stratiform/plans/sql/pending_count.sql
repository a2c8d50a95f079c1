-- Staged rows NOT IN bronze, counted, and whether any are pending.
SELECT count(*) AS pending, count(*) > 0 AS ready FROM staged_docs
WHERE json_extract_string(raw, '$.id') NOT IN (SELECT id FROM bronze_details)
