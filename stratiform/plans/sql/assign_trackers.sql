-- Every silver row numbered after the largest gold tracker.
SELECT
    (SELECT coalesce(max(customer_tracker), 0) FROM gold_details) + row_number() OVER (ORDER BY id ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST, gender ASC NULLS LAST, country ASC NULLS LAST, address ASC NULLS LAST, post_code ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, timezone ASC NULLS LAST, email ASC NULLS LAST, username ASC NULLS LAST, id_name ASC NULLS LAST, id_value ASC NULLS LAST, dob ASC NULLS LAST, age ASC NULLS LAST, registered_date ASC NULLS LAST, phone ASC NULLS LAST, picture ASC NULLS LAST, nationality ASC NULLS LAST) AS customer_tracker,
    id, first_name, last_name, gender, country, address, post_code, latitude, longitude, timezone, email, username, id_name, id_value, dob, age, registered_date, phone, picture, nationality
FROM silver_details
