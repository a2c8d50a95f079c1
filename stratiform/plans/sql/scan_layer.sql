-- The whole gold table.
SELECT * FROM gold_details
