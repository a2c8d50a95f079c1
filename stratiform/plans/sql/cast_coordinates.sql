-- Coordinates as doubles.
SELECT id, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM bronze_details
