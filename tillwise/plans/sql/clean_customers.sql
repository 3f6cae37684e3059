-- The earliest record of each customer, with city and state in a uniform case.
SELECT customer_id, customer_zip_code_prefix,
       array_to_string(
           [if(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)
            FOR run IN regexp_extract_all(customer_city, '\pL+|\PL+|^$')], '') AS customer_city,
       upper(customer_state) AS customer_state
FROM raw_customers
WHERE source_row IN (SELECT min(source_row) FROM raw_customers GROUP BY customer_id)
