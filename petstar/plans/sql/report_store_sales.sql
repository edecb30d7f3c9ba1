-- The report_store_sales table as defined above.
SELECT * FROM report_store_sales
