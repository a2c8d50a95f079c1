-- Composed country, address and timezone texts of each successful response.
WITH unwrapped AS (
    SELECT request_id, json_extract(body, '$.results[0]') AS profile FROM api_responses
    WHERE status = 200 AND try(json_extract(body, '$.results[0]')) IS NOT NULL
)
SELECT request_id,
    coalesce(json_extract_string(profile, '$.location.country'), 'None') || ', ' || coalesce(json_extract_string(profile, '$.location.state'), 'None') || ', ' || coalesce(json_extract_string(profile, '$.location.city'), 'None') AS country,
    coalesce(json_extract_string(profile, '$.location.street.number'), 'None') || ' ' || coalesce(json_extract_string(profile, '$.location.street.name'), 'None') AS address,
    coalesce(json_extract_string(profile, '$.location.timezone.offset'), 'None') || ', ' || coalesce(json_extract_string(profile, '$.location.timezone.description'), 'None') AS timezone
FROM unwrapped
