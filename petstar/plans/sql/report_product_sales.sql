-- The report_product_sales table as defined above.
SELECT * FROM report_product_sales
