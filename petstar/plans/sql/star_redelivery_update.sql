, deliveries AS (
    SELECT 'before' AS state, sale_date, sale_total_price FROM staging_sales
    UNION ALL SELECT 'after', sale_date, sale_total_price FROM staging_sales WHERE source_file NOT IN (SELECT source_file FROM sales_redeliveries)
    UNION ALL SELECT 'after', sale_date, sale_total_price FROM sales_redeliveries
)
SELECT CAST(year(sale_date) AS INT) AS year_number, CAST(month(sale_date) AS INT) AS month_number,
       count(*) FILTER (state = 'before') AS orders_before, count(*) FILTER (state = 'after') AS orders_after,
       CAST(sum(sale_total_price) FILTER (state = 'before') AS DOUBLE) AS revenue_before,
       CAST(sum(sale_total_price) FILTER (state = 'after') AS DOUBLE) AS revenue_after
FROM deliveries WHERE sale_date IS NOT NULL GROUP BY 1, 2
