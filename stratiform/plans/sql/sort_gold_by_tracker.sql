-- Gold in tracker order.
SELECT * FROM gold_details ORDER BY customer_tracker
