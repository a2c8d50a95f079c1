-- Bronze rows whose short id is NOT IN silver.
SELECT * FROM bronze_details WHERE substr(id, 1, 5) NOT IN (SELECT id FROM silver_details)
