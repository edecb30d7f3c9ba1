-- Members, distinct keys and shared keys per hashed dimension.
SELECT 'customer' AS dimension, CAST(count(*) AS BIGINT) AS members, CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_keys,
    CAST((SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS shared_keys
FROM dim_customer
UNION ALL
SELECT 'seller', count(*), count(DISTINCT seller_key),
    (SELECT count(*) FROM (SELECT seller_key FROM dim_seller GROUP BY 1 HAVING count(*) > 1)) FROM dim_seller
UNION ALL
SELECT 'supplier', count(*), count(DISTINCT supplier_key),
    (SELECT count(*) FROM (SELECT supplier_key FROM dim_supplier GROUP BY 1 HAVING count(*) > 1)) FROM dim_supplier
UNION ALL
SELECT 'store', count(*), count(DISTINCT store_key),
    (SELECT count(*) FROM (SELECT store_key FROM dim_store GROUP BY 1 HAVING count(*) > 1)) FROM dim_store
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_key),
    (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1)) FROM dim_product
