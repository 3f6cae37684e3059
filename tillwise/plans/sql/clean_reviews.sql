-- The earliest record of each review, with placeholders for missing text.
SELECT * EXCLUDE (source_row) REPLACE (
           coalesce(review_comment_title, 'No Title') AS review_comment_title,
           coalesce(review_comment_message, 'No Comment') AS review_comment_message)
FROM raw_reviews
WHERE source_row IN (SELECT min(source_row) FROM raw_reviews GROUP BY review_id)
