SELECT * EXCLUDE (delivery), count(*) FILTER (delivery = 1) AS copies_before, count(*) FILTER (delivery = 2) AS copies_after
FROM (
    SELECT *, 1 AS delivery FROM staging_sales WHERE source_file IN (SELECT source_file FROM sales_redeliveries)
    UNION ALL BY NAME SELECT *, 2 AS delivery FROM sales_redeliveries
)
GROUP BY ALL HAVING count(*) FILTER (delivery = 1) <> count(*) FILTER (delivery = 2)
