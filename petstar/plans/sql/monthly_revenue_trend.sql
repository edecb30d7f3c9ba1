SELECT r.year_number, r.month_number, r.total_revenue,
       p.total_revenue AS previous_month_revenue,
       y.total_revenue AS previous_year_revenue,
       r.total_revenue / NULLIF(p.total_revenue, 0) AS month_ratio,
       r.total_revenue / NULLIF(y.total_revenue, 0) AS year_ratio,
       CAST(SUM(CAST(r.total_revenue AS DECIMAL(38,2))) OVER (PARTITION BY r.year_number ORDER BY r.month_number) AS DOUBLE)
           AS year_to_date_revenue
FROM report_time_sales r
LEFT JOIN report_time_sales p ON p.year_number * 12 + p.month_number = r.year_number * 12 + r.month_number - 1
LEFT JOIN report_time_sales y ON y.year_number = r.year_number - 1 AND y.month_number = r.month_number
