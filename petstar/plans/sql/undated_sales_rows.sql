-- Staged sales without a sale date, per file.
SELECT source_file, CAST(count(*) AS BIGINT) AS undated_rows, CAST(sum(sale_quantity) AS BIGINT) AS undated_quantity,
    CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS undated_amount
FROM flat WHERE sale_date IS NULL GROUP BY source_file
