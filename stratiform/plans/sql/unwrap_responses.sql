-- The first result of each successful response as JSON text.
SELECT request_id, CAST(json_extract(body, '$.results[0]') AS VARCHAR) AS profile FROM api_responses
WHERE status = 200 AND try(json_extract(body, '$.results[0]')) IS NOT NULL
