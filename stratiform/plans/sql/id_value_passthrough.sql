-- id_value unchanged.
SELECT id, id_value FROM bronze_details
