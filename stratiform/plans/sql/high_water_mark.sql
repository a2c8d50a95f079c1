-- Largest gold tracker, or 0.
SELECT CAST(coalesce(max(customer_tracker), 0) AS BIGINT) AS last_tracker FROM gold_details
