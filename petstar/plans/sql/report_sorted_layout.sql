-- Monthly report with each month's position in calendar order.
SELECT CAST(row_number() OVER (ORDER BY year_number, month_number) AS BIGINT) AS row_position, *
FROM report_time_sales
