-- The dim_date table as defined above.
SELECT * FROM dim_date
