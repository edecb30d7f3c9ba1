-- The sales_mart table as defined above.
SELECT * FROM sales_mart
