-- The dim_store table as defined above.
SELECT * FROM dim_store
