-- Id ranges of the numbered tables.
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows, min(customer_id) AS min_id, max(customer_id) AS max_id,
    CAST(CASE WHEN count(*) > 0 THEN count(DISTINCT customer_id) END AS BIGINT) AS distinct_ids FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*), min(seller_id), max(seller_id), CASE WHEN count(*) > 0 THEN count(DISTINCT seller_id) END FROM dim_seller
UNION ALL SELECT 'dim_supplier', count(*), min(supplier_id), max(supplier_id), CASE WHEN count(*) > 0 THEN count(DISTINCT supplier_id) END FROM dim_supplier
UNION ALL SELECT 'dim_store', count(*), min(store_id), max(store_id), CASE WHEN count(*) > 0 THEN count(DISTINCT store_id) END FROM dim_store
UNION ALL SELECT 'dim_product_category', count(*), min(product_category_id), max(product_category_id),
    CASE WHEN count(*) > 0 THEN count(DISTINCT product_category_id) END FROM dim_product_category
UNION ALL SELECT 'dim_product', count(*), min(product_id), max(product_id), CASE WHEN count(*) > 0 THEN count(DISTINCT product_id) END FROM dim_product
UNION ALL SELECT 'fact_sales', count(*), min(sale_id), max(sale_id), CASE WHEN count(*) > 0 THEN count(DISTINCT sale_id) END FROM fact_sales
