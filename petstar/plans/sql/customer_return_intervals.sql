SELECT customer_id, count(*) AS sale_days, max(day) AS last_sale_date, median(gap) AS median_gap, max(gap) AS longest_gap,
       date_diff('day', max(day), (SELECT max(sale_date) FROM staging_sales)) AS days_since_last
FROM (
    SELECT customer_id, day, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
    FROM (SELECT DISTINCT customer_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact_sales)
)
GROUP BY customer_id
