-- Per username, the highest-offset usable message.
WITH messages AS (
    SELECT "offset", try(decode(value)) AS text FROM profile_messages
),
objects AS (
    SELECT "offset", text, coalesce(json_valid(text), false) AND json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' AS is_object FROM messages
),
fields AS (
    SELECT "offset", text, is_object,
        CASE WHEN is_object THEN json_extract_string(text, '$.username') END AS username,
        CASE WHEN is_object THEN json_extract_string(text, '$.id') END AS profile_id
    FROM objects
),
usable AS (
    SELECT "offset", text, username, profile_id, coalesce(is_object AND username IS NOT NULL, false) AS ok FROM fields
)
SELECT username, "offset", text AS value FROM usable WHERE ok
QUALIFY row_number() OVER (PARTITION BY username ORDER BY "offset" DESC) = 1
