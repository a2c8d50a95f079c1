-- Staged documents for ids in bronze whose email or phone no bronze row of that id has.
WITH staged AS (
    SELECT
        json_extract_string(raw, '$.id') AS id,
        json_extract_string(raw, '$.username') AS username,
        json_extract_string(raw, '$.email') AS email,
        json_extract_string(raw, '$.phone') AS phone,
        file_name,
        loaded_at
    FROM staged_docs
)
SELECT * FROM staged AS s
WHERE s.id IN (SELECT id FROM bronze_details WHERE id IS NOT NULL)
  AND NOT EXISTS (
    SELECT 1 FROM bronze_details AS b
    WHERE b.id = s.id AND b.email IS NOT DISTINCT FROM s.email AND b.phone IS NOT DISTINCT FROM s.phone
  )
