-- Every message decoded into the typed profile columns, with whether it is a JSON object.
WITH messages AS (
    SELECT "offset", try(decode(value)) AS text FROM profile_messages
),
marked AS (
    SELECT "offset", text, coalesce(json_valid(text), false) AND coalesce(json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT', false) AS ok FROM messages
)
SELECT "offset", ok,
    CASE WHEN ok THEN json_extract_string(text, '$.id') END AS id,
    CASE WHEN ok THEN json_extract_string(text, '$.first_name') END AS first_name,
    CASE WHEN ok THEN json_extract_string(text, '$.last_name') END AS last_name,
    CASE WHEN ok THEN json_extract_string(text, '$.gender') END AS gender,
    CASE WHEN ok THEN json_extract_string(text, '$.country') END AS country,
    CASE WHEN ok THEN json_extract_string(text, '$.address') END AS address,
    CASE WHEN ok THEN json_extract_string(text, '$.post_code') END AS post_code,
    CASE WHEN ok THEN json_extract_string(text, '$.latitude') END AS latitude,
    CASE WHEN ok THEN json_extract_string(text, '$.longitude') END AS longitude,
    CASE WHEN ok THEN json_extract_string(text, '$.timezone') END AS timezone,
    CASE WHEN ok THEN json_extract_string(text, '$.email') END AS email,
    CASE WHEN ok THEN json_extract_string(text, '$.username') END AS username,
    CASE WHEN ok THEN json_extract_string(text, '$.id_name') END AS id_name,
    CASE WHEN ok THEN json_extract_string(text, '$.id_value') END AS id_value,
    CASE WHEN ok THEN json_extract_string(text, '$.dob') END AS dob,
    CASE WHEN ok THEN CAST(trunc(CAST(json_extract_string(text, '$.age') AS DOUBLE)) AS BIGINT) END AS age,
    CASE WHEN ok THEN json_extract_string(text, '$.registered_date') END AS registered_date,
    CASE WHEN ok THEN json_extract_string(text, '$.phone') END AS phone,
    CASE WHEN ok THEN json_extract_string(text, '$.picture') END AS picture,
    CASE WHEN ok THEN json_extract_string(text, '$.nationality') END AS nationality
FROM marked
