-- Messages before the first unusable one, their distinct usernames, and whether there were none.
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
),
cut AS (SELECT min("offset") FILTER (WHERE NOT ok) AS first_bad FROM usable),
counted AS (SELECT * FROM usable, cut WHERE first_bad IS NULL OR "offset" < first_bad)
SELECT count(*) AS handled, count(DISTINCT username) AS objects, count(*) = 0 AS empty_run FROM counted
