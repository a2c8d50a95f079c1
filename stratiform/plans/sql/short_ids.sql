-- Short id of every bronze row.
SELECT substr(id, 1, 5) AS id FROM bronze_details
