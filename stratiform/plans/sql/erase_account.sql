-- Rows of each table that hold data of the test account, and all others.
WITH texts AS (
    SELECT 'api_responses' AS table_name, body AS text, NULL AS file FROM api_responses
    UNION ALL SELECT 'profile_messages', coalesce(try(decode(value)), value::VARCHAR), NULL FROM profile_messages
    UNION ALL SELECT 'landed_objects', content, path FROM landed_objects
    UNION ALL SELECT 'staged_docs', raw, file_name FROM staged_docs
    UNION ALL SELECT 'staging_load_docs', raw, file_name FROM staging_load_docs
),
parsed AS (
    SELECT *, CASE WHEN json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END AS object FROM texts
),
all_rows AS (
    SELECT table_name, text, file, object IS NOT NULL AS is_object, CASE WHEN table_name = 'api_responses'
        THEN list_transform(json_extract(object, '$.results[*].login'), lambda l: {'id': json_extract_string(l, '$.uuid'), 'username': json_extract_string(l, '$.username')})
        ELSE [{'id': json_extract_string(object, '$.id'), 'username': json_extract_string(object, '$.username')}] END AS profiles
    FROM parsed
    UNION ALL SELECT 'bronze_details', NULL, NULL, true, [{'id': id, 'username': username}] FROM bronze_details
    UNION ALL SELECT 'silver_details', NULL, NULL, true, [{'id': NULL, 'username': username}] FROM silver_details
    UNION ALL SELECT 'gold_details', NULL, NULL, true, [{'id': NULL, 'username': username}] FROM gold_details
    UNION ALL SELECT 'load_log', NULL, file_name, true, [] FROM load_log
),
ids AS (
    SELECT coalesce(list(DISTINCT p.id) FILTER (p.id IS NOT NULL), []) AS ids
    FROM (SELECT unnest(profiles) AS p FROM all_rows) WHERE p.username = 'loadcheck_bot'
),
marked AS (
    SELECT table_name, coalesce(file = 'customer_details/loadcheck_bot.json', false)
        OR coalesce(len(list_filter(profiles, lambda p: coalesce(p.username = 'loadcheck_bot', false) OR coalesce(list_contains(ids, p.id), false))) > 0, false)
        OR coalesce(NOT is_object AND len(list_filter(list_append(ids, 'loadcheck_bot'), lambda n: contains(text, n))) > 0, false) AS gone
    FROM all_rows, ids
)
SELECT table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept FROM marked GROUP BY table_name
