-- The fact_sales table as defined above.
SELECT * FROM fact_sales
