-- Nulls and copies per raw source.
-- uses: raw_cells
SELECT source, count(record) AS row_count, max(len(cells))::INTEGER AS column_count,
       sum(nulls)::BIGINT AS null_values,
       count(record) - count(DISTINCT cells) FILTER (record IS NOT NULL) AS duplicates
FROM (
    SELECT source, record, list(cell ORDER BY column_name) AS cells,
           count(record) - count(cell) AS nulls
    FROM raw_cells
    GROUP BY ALL
)
GROUP BY ALL
