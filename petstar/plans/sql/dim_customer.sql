-- The dim_customer table as defined above.
SELECT * FROM dim_customer
