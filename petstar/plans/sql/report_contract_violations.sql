-- Nulls in required report columns.
SELECT 'report_product_sales' AS report_name,
    CAST(coalesce(sum((product_id IS NULL)::INT + (product_name IS NULL)::INT + (total_quantity IS NULL)::INT
        + (total_revenue IS NULL)::INT + (sales_count IS NULL)::INT + (sales_rank IS NULL)::INT), 0) AS BIGINT) AS null_cells,
    CAST(count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR total_quantity IS NULL
        OR total_revenue IS NULL OR sales_count IS NULL OR sales_rank IS NULL) AS BIGINT) AS bad_rows
FROM report_product_sales
UNION ALL
SELECT 'report_customer_sales',
    coalesce(sum((customer_id IS NULL)::INT + (orders_count IS NULL)::INT + (total_quantity IS NULL)::INT
        + (total_spent IS NULL)::INT + (avg_order_amount IS NULL)::INT), 0),
    count(*) FILTER (WHERE customer_id IS NULL OR orders_count IS NULL OR total_quantity IS NULL
        OR total_spent IS NULL OR avg_order_amount IS NULL)
FROM report_customer_sales
UNION ALL
SELECT 'report_time_sales',
    coalesce(sum((year_number IS NULL)::INT + (month_number IS NULL)::INT + (month_name IS NULL)::INT
        + (orders_count IS NULL)::INT + (total_quantity IS NULL)::INT + (total_revenue IS NULL)::INT
        + (avg_order_amount IS NULL)::INT), 0),
    count(*) FILTER (WHERE year_number IS NULL OR month_number IS NULL OR month_name IS NULL OR orders_count IS NULL
        OR total_quantity IS NULL OR total_revenue IS NULL OR avg_order_amount IS NULL)
FROM report_time_sales
UNION ALL
SELECT 'report_store_sales',
    coalesce(sum((store_id IS NULL)::INT + (orders_count IS NULL)::INT + (total_quantity IS NULL)::INT
        + (total_revenue IS NULL)::INT + (avg_order_amount IS NULL)::INT), 0),
    count(*) FILTER (WHERE store_id IS NULL OR orders_count IS NULL OR total_quantity IS NULL
        OR total_revenue IS NULL OR avg_order_amount IS NULL)
FROM report_store_sales
UNION ALL
SELECT 'report_supplier_sales',
    coalesce(sum((supplier_id IS NULL)::INT + (orders_count IS NULL)::INT + (total_quantity IS NULL)::INT
        + (total_revenue IS NULL)::INT + (avg_product_price IS NULL)::INT), 0),
    count(*) FILTER (WHERE supplier_id IS NULL OR orders_count IS NULL OR total_quantity IS NULL
        OR total_revenue IS NULL OR avg_product_price IS NULL)
FROM report_supplier_sales
UNION ALL
SELECT 'report_product_quality',
    coalesce(sum((product_id IS NULL)::INT + (product_name IS NULL)::INT + (total_quantity IS NULL)::INT
        + (total_revenue IS NULL)::INT + (rating_sales_correlation IS NULL)::INT), 0),
    count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR total_quantity IS NULL
        OR total_revenue IS NULL OR rating_sales_correlation IS NULL)
FROM report_product_quality
