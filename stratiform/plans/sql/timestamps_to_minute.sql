-- Dates at minute precision on their own wall clock.
SELECT id,
    strftime(CAST(substr(dob, 1, 19) AS TIMESTAMP), '%Y-%m-%d %H:%M') AS dob,
    strftime(CAST(substr(registered_date, 1, 19) AS TIMESTAMP), '%Y-%m-%d %H:%M') AS registered_date
FROM bronze_details
