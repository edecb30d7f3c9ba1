-- Sales dated more than 45 days before the UTC date of their file's first arrival.
SELECT f.source_file, a.first_arrival, CAST(count(*) AS BIGINT) AS late_rows, min(f.sale_date) AS oldest_sale_date,
    CAST(count(DISTINCT year(f.sale_date) * 100 + month(f.sale_date)) AS BIGINT) AS late_months
FROM staging_sales f
JOIN (SELECT file_name, min(arrived_at) AS first_arrival FROM file_arrivals GROUP BY file_name) a ON a.file_name = f.source_file
WHERE f.sale_date IS NOT NULL
  AND date_diff('day', f.sale_date, CAST(timezone('UTC', a.first_arrival) AS DATE)) > 45
GROUP BY f.source_file, a.first_arrival
