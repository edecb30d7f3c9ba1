-- The dim_seller table as defined above.
SELECT * FROM dim_seller
