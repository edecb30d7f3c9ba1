-- Sale rows, quantity and revenue of the fact and of each report.
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS sale_rows, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
    CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue FROM fact_sales
UNION ALL SELECT 'report_product_sales', sum(sales_count), sum(total_quantity),
    CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) FROM report_product_sales
UNION ALL SELECT 'report_customer_sales', sum(orders_count), sum(total_quantity),
    CAST(sum(CAST(total_spent AS DECIMAL(38, 2))) AS DOUBLE) FROM report_customer_sales
UNION ALL SELECT 'report_time_sales', sum(orders_count), sum(total_quantity),
    CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) FROM report_time_sales
UNION ALL SELECT 'report_store_sales', sum(orders_count), sum(total_quantity),
    CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) FROM report_store_sales
UNION ALL SELECT 'report_supplier_sales', sum(orders_count), sum(total_quantity),
    CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) FROM report_supplier_sales
UNION ALL SELECT 'report_product_quality',
    (SELECT count(*) FROM fact_sales WHERE product_id IN (SELECT product_id FROM report_product_quality)),
    sum(total_quantity), CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) FROM report_product_quality
