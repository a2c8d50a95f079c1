-- Short ids shared by two or more distinct full ids in bronze.
SELECT substr(id, 1, 5) AS short_id, count(DISTINCT id) AS ids, count(*) AS rows
FROM bronze_details
WHERE id IS NOT NULL
GROUP BY substr(id, 1, 5)
HAVING count(DISTINCT id) >= 2
