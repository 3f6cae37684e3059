-- A record is well formed if it is nothing but at most six comma-led fields.
-- uses: missing_markers
WITH split AS (
    SELECT source_row,
           regexp_extract_all(',' || record_text, ',("([^"]|"")*"|[^",\r\n]*)', 1) AS tokens,
           len(tokens) > 6 OR array_to_string(tokens, ',') <> record_text AS is_malformed
    FROM review_csv_records
    WHERE record_text <> ''
), unquoted AS (
    SELECT *, [if(t[1] = '"', replace(t[2:-2], '""', '"'), t) FOR t IN tokens] AS texts FROM split
), present AS (
    SELECT *, [if(is_malformed OR list_contains(markers, t), NULL, t) FOR t IN texts] AS f
    FROM unquoted, missing_markers
)
SELECT source_row, f[1] AS review_id, f[2] AS order_id,
       try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INTEGER) AS review_score,
       f[4] AS review_comment_title, f[5] AS review_comment_message,
       f[6] AS review_creation_date, is_malformed
FROM present
