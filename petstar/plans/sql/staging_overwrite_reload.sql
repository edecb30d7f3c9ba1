-- Staging reloaded in replace mode holds each staged row once.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_files FROM staging_sales
