-- Each profile id with the smallest id it is linked to by shared emails and usernames.
WITH RECURSIVE texts AS (
    SELECT try(decode(value)) AS text FROM profile_messages
),
profiles AS (
    SELECT DISTINCT json_extract_string(text, '$.id') AS id, nullif(translate(json_extract_string(text, '$.email'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email, nullif(json_extract_string(text, '$.username'), '') AS username
    FROM (SELECT CASE WHEN json_valid(text) THEN text END AS text FROM texts) WHERE json_type(text) = 'OBJECT'
),
links AS (
    SELECT a.id, b.id AS other FROM profiles a JOIN profiles b ON a.email = b.email
    UNION SELECT a.id, b.id FROM profiles a JOIN profiles b ON a.username = b.username
),
reached AS (
    SELECT DISTINCT id, id AS other FROM profiles WHERE id IS NOT NULL
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id WHERE l.other IS NOT NULL
)
SELECT id, min(other) AS customer_id, count(*) AS profiles FROM reached GROUP BY id
