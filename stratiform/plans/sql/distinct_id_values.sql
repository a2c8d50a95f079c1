-- Distinct silver id_value, NULL included.
SELECT DISTINCT id_value FROM silver_details
