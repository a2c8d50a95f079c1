-- Bronze rows whose short id is some non-null silver id.
SELECT * FROM bronze_details WHERE substr(id, 1, 5) IN (SELECT id FROM silver_details WHERE id IS NOT NULL)
