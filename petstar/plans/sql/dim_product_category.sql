-- The dim_product_category table as defined above.
SELECT * FROM dim_product_category
