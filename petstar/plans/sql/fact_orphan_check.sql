-- Fact ids without a dimension member (none for a correct star).
SELECT 'customer_id' AS id_column, CAST(count(*) AS BIGINT) AS fact_rows,
    CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)) AS BIGINT) AS orphan_rows,
    CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_ids FROM fact_sales
UNION ALL SELECT 'seller_id', count(*), count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller)),
    count(*) FILTER (WHERE seller_id IS NULL) FROM fact_sales
UNION ALL SELECT 'supplier_id', count(*), count(*) FILTER (WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)),
    count(*) FILTER (WHERE supplier_id IS NULL) FROM fact_sales
UNION ALL SELECT 'store_id', count(*), count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store)),
    count(*) FILTER (WHERE store_id IS NULL) FROM fact_sales
UNION ALL SELECT 'product_id', count(*), count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)),
    count(*) FILTER (WHERE product_id IS NULL) FROM fact_sales
UNION ALL SELECT 'date_id', count(*), count(*) FILTER (WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)),
    count(*) FILTER (WHERE date_id IS NULL) FROM fact_sales
