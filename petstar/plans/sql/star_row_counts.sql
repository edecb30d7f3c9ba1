-- Row counts of staging and the main star tables.
SELECT 'staging_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staging_sales
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
