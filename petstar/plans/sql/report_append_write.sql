-- The monthly report appended twice: two copies of each month.
SELECT year_number, month_number, CAST(2 AS BIGINT) AS copies, orders_count FROM report_time_sales
