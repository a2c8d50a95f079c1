WITH dated AS (
  SELECT CASE WHEN contains(country, ', ') THEN split_part(country, ', ', 1) ELSE country END AS country,
    CAST(date_trunc('month', TRY_CAST(registered_date AS TIMESTAMP)) AS DATE) AS month
  FROM gold_details WHERE regexp_full_match(registered_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
), counted AS (SELECT * FROM dated WHERE month IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM counted
), grid AS (
  SELECT c.country, m.month,
    (SELECT count(*) FROM counted n WHERE n.country IS NOT DISTINCT FROM c.country AND n.month = m.month) AS new_customers,
    (SELECT count(*) FROM counted n WHERE n.country IS NOT DISTINCT FROM c.country AND n.month <= m.month) AS total_customers
  FROM (SELECT DISTINCT country FROM counted) c, months m
)
SELECT *, total_customers / (SELECT count(*) FROM counted n WHERE n.month <= grid.month) AS share FROM grid
