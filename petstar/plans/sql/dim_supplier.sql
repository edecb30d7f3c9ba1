-- The dim_supplier table as defined above.
SELECT * FROM dim_supplier
