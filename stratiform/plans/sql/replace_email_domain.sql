-- Literal example.com replaced by yahoo.com.
SELECT id, replace(email, 'example.com', 'yahoo.com') AS email FROM bronze_details
