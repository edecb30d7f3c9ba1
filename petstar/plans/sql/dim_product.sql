-- The dim_product table as defined above.
SELECT * FROM dim_product
