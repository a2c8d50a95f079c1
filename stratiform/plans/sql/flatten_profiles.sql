-- The 20 flat fields of each successful response's first result.
WITH unwrapped AS (
    SELECT request_id, json_extract(body, '$.results[0]') AS profile FROM api_responses
    WHERE status = 200 AND try(json_extract(body, '$.results[0]')) IS NOT NULL
)
SELECT request_id,
    json_extract_string(profile, '$.login.uuid') AS id,
    json_extract_string(profile, '$.name.first') AS first_name,
    json_extract_string(profile, '$.name.last') AS last_name,
    json_extract_string(profile, '$.gender') AS gender,
    coalesce(json_extract_string(profile, '$.location.country'), 'None') || ', ' || coalesce(json_extract_string(profile, '$.location.state'), 'None') || ', ' || coalesce(json_extract_string(profile, '$.location.city'), 'None') AS country,
    coalesce(json_extract_string(profile, '$.location.street.number'), 'None') || ' ' || coalesce(json_extract_string(profile, '$.location.street.name'), 'None') AS address,
    json_extract_string(profile, '$.location.postcode') AS post_code,
    json_extract_string(profile, '$.location.coordinates.latitude') AS latitude,
    json_extract_string(profile, '$.location.coordinates.longitude') AS longitude,
    coalesce(json_extract_string(profile, '$.location.timezone.offset'), 'None') || ', ' || coalesce(json_extract_string(profile, '$.location.timezone.description'), 'None') AS timezone,
    json_extract_string(profile, '$.email') AS email,
    json_extract_string(profile, '$.login.username') AS username,
    json_extract_string(profile, '$.id.name') AS id_name,
    json_extract_string(profile, '$.id.value') AS id_value,
    json_extract_string(profile, '$.dob.date') AS dob,
    CAST(trunc(TRY_CAST(json_extract_string(profile, '$.dob.age') AS DOUBLE)) AS BIGINT) AS age,
    json_extract_string(profile, '$.registered.date') AS registered_date,
    json_extract_string(profile, '$.phone') AS phone,
    json_extract_string(profile, '$.picture.large') AS picture,
    json_extract_string(profile, '$.nat') AS nationality
FROM unwrapped
