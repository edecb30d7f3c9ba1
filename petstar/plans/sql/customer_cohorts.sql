-- Every customer's months against every month up to the latest.
SELECT f.first_month, date_diff('month', f.first_month, m.month) AS months_later, count(DISTINCT f.customer_id) AS cohort_size,
       count(DISTINCT s.customer_id) AS customers, count(DISTINCT s.customer_id) / count(DISTINCT f.customer_id) AS share
FROM (SELECT customer_id, date_trunc('month', min(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')))::DATE AS first_month FROM fact_sales GROUP BY 1) f
JOIN (
    SELECT unnest(range(date_trunc('month', min(sale_date)), max(sale_date) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month FROM staging_sales
) m ON m.month >= f.first_month
LEFT JOIN fact_sales s ON s.customer_id = f.customer_id AND s.date_id // 100 = year(m.month) * 100 + month(m.month)
GROUP BY 1, m.month
