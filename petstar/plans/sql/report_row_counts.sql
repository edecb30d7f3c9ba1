-- Row counts of the six report tables.
SELECT 'report_product_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM report_product_sales
UNION ALL SELECT 'report_customer_sales', count(*) FROM report_customer_sales
UNION ALL SELECT 'report_time_sales', count(*) FROM report_time_sales
UNION ALL SELECT 'report_store_sales', count(*) FROM report_store_sales
UNION ALL SELECT 'report_supplier_sales', count(*) FROM report_supplier_sales
UNION ALL SELECT 'report_product_quality', count(*) FROM report_product_quality
