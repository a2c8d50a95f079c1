-- Silver rows whose id is NOT IN gold.
SELECT * FROM silver_details WHERE id NOT IN (SELECT id FROM gold_details)
