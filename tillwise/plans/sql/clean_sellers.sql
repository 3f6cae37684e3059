-- The earliest record of each seller, with city and state in a uniform case.
SELECT seller_id, seller_zip_code_prefix,
       array_to_string(
           [if(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)
            FOR run IN regexp_extract_all(seller_city, '\pL+|\PL+|^$')], '') AS seller_city,
       upper(seller_state) AS seller_state
FROM raw_sellers
WHERE source_row IN (SELECT min(source_row) FROM raw_sellers GROUP BY seller_id)
