-- Run summary: rows of staging, the seven dimensions, the fact and six reports.
SELECT 'staging_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staging_sales
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_product_category', count(*) FROM dim_product_category
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'report_product_sales', count(*) FROM report_product_sales
UNION ALL SELECT 'report_customer_sales', count(*) FROM report_customer_sales
UNION ALL SELECT 'report_time_sales', count(*) FROM report_time_sales
UNION ALL SELECT 'report_store_sales', count(*) FROM report_store_sales
UNION ALL SELECT 'report_supplier_sales', count(*) FROM report_supplier_sales
UNION ALL SELECT 'report_product_quality', count(*) FROM report_product_quality
