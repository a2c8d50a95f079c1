-- Empty id_name as the text NULL.
SELECT id, CASE WHEN id_name = '' THEN 'NULL' ELSE id_name END AS id_name FROM bronze_details
