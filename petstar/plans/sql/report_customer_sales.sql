-- The report_customer_sales table as defined above.
SELECT * FROM report_customer_sales
