-- Rows, distinct rows and repeats per delivered file.
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT s) AS BIGINT) AS distinct_rows,
    CAST(count(*) - count(DISTINCT s) AS BIGINT) AS repeated_rows
FROM (SELECT source_file, s FROM staging_sales s)
GROUP BY source_file
