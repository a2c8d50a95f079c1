-- Gender recoded for every bronze row.
SELECT id, CASE WHEN gender = 'male' THEN 'Male' WHEN gender = 'female' THEN 'Female' ELSE gender END AS gender FROM bronze_details
