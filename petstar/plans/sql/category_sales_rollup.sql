SELECT CASE GROUPING(product_category, pet_category) WHEN 0 THEN 'pair' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       product_category, pet_category,
       COUNT(DISTINCT product_id) AS products,
       COUNT(*) AS sales_count,
       CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(sale_total_price AS DECIMAL(12,2))) AS DOUBLE) AS total_revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ROLLUP (product_category, pet_category)
HAVING COUNT(*) > 0
