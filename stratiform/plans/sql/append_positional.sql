-- Bronze after appending the staged documents typed by position.
SELECT * FROM bronze_details
UNION ALL
SELECT
    json_extract_string(raw, '$.id') AS id,
    json_extract_string(raw, '$.first_name') AS first_name,
    json_extract_string(raw, '$.last_name') AS last_name,
    json_extract_string(raw, '$.gender') AS gender,
    json_extract_string(raw, '$.country') AS country,
    json_extract_string(raw, '$.address') AS address,
    json_extract_string(raw, '$.post_code') AS post_code,
    json_extract_string(raw, '$.latitude') AS latitude,
    json_extract_string(raw, '$.longitude') AS longitude,
    json_extract_string(raw, '$.timezone') AS timezone,
    json_extract_string(raw, '$.email') AS email,
    json_extract_string(raw, '$.username') AS username,
    json_extract_string(raw, '$.id_name') AS id_name,
    json_extract_string(raw, '$.id_value') AS id_value,
    json_extract_string(raw, '$.dob') AS dob,
    CAST(trunc(CAST(json_extract_string(raw, '$.age') AS DOUBLE)) AS BIGINT) AS age,
    json_extract_string(raw, '$.registered_date') AS registered_date,
    json_extract_string(raw, '$.phone') AS phone,
    json_extract_string(raw, '$.picture') AS picture,
    json_extract_string(raw, '$.nationality') AS nationality
FROM staged_docs
