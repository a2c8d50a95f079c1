-- Loads into staging in the hour up to 2024-03-31 12:00 UTC.
SELECT * FROM load_log
WHERE table_name = 'customer_details_json_stage'
  AND last_load_time >= TIMESTAMPTZ '2024-03-31 11:00:00+00'
  AND last_load_time <= TIMESTAMPTZ '2024-03-31 12:00:00+00'
