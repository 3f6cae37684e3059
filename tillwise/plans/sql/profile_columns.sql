-- Nulls and distinct values per raw column.
-- uses: raw_cells
SELECT source, column_name, count(record) AS row_count, count(record) - count(cell) AS null_values,
       count(DISTINCT cell) AS distinct_values
FROM raw_cells
GROUP BY ALL
