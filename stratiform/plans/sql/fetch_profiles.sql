WITH calls AS (
    SELECT request_id, status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.results[0]') END AS first
    FROM api_responses
), named AS (
    SELECT *, CASE WHEN status <> 200 THEN 'failed' WHEN coalesce(CAST(first AS VARCHAR), 'null') IN ('null', '{}') THEN 'empty' ELSE 'profile' END AS outcome
    FROM calls
)
SELECT request_id, status, outcome, CASE WHEN outcome = 'profile' THEN json_extract_string(first, '$.login.uuid') END AS profile_id
FROM named
