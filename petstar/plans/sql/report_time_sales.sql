-- The report_time_sales table as defined above.
SELECT * FROM report_time_sales
