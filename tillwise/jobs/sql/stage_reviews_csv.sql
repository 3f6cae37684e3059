-- The clean reviews, except that text which reads as a missing value comes back null.
-- uses: clean_reviews, missing_markers
SELECT CASE WHEN NOT list_contains(markers, COLUMNS('^(review|order)_.*')::VARCHAR)
            THEN COLUMNS('^(review|order)_.*') END AS "\0"
FROM clean_reviews, missing_markers
