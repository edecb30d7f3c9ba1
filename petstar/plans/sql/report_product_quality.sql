-- The report_product_quality table as defined above.
SELECT * FROM report_product_quality
