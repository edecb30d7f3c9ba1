-- Members whose content key is shared with another member, with their staged rows.
SELECT 'customer' AS dimension, d.customer_id AS member_id, d.customer_key AS member_key,
    CAST((SELECT count(*) FROM flat f WHERE f.sale_customer_id IS NOT DISTINCT FROM d.sale_customer_id
        AND f.customer_first_name IS NOT DISTINCT FROM d.customer_first_name
        AND f.customer_last_name IS NOT DISTINCT FROM d.customer_last_name
        AND f.customer_age IS NOT DISTINCT FROM d.customer_age
        AND f.customer_email IS NOT DISTINCT FROM d.customer_email
        AND f.customer_country IS NOT DISTINCT FROM d.customer_country
        AND f.customer_postal_code IS NOT DISTINCT FROM d.customer_postal_code
        AND f.customer_pet_type IS NOT DISTINCT FROM d.customer_pet_type
        AND f.customer_pet_name IS NOT DISTINCT FROM d.customer_pet_name
        AND f.customer_pet_breed IS NOT DISTINCT FROM d.customer_pet_breed) AS BIGINT) AS rows
FROM dim_customer d WHERE d.customer_key IN (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'seller', d.seller_id, d.seller_key,
    (SELECT count(*) FROM flat f WHERE f.sale_seller_id IS NOT DISTINCT FROM d.sale_seller_id
        AND f.seller_first_name IS NOT DISTINCT FROM d.seller_first_name
        AND f.seller_last_name IS NOT DISTINCT FROM d.seller_last_name
        AND f.seller_email IS NOT DISTINCT FROM d.seller_email
        AND f.seller_country IS NOT DISTINCT FROM d.seller_country
        AND f.seller_postal_code IS NOT DISTINCT FROM d.seller_postal_code)
FROM dim_seller d WHERE d.seller_key IN (SELECT seller_key FROM dim_seller GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'supplier', d.supplier_id, d.supplier_key,
    (SELECT count(*) FROM flat f WHERE f.supplier_name IS NOT DISTINCT FROM d.supplier_name
        AND f.supplier_contact IS NOT DISTINCT FROM d.supplier_contact
        AND f.supplier_email IS NOT DISTINCT FROM d.supplier_email
        AND f.supplier_phone IS NOT DISTINCT FROM d.supplier_phone
        AND f.supplier_address IS NOT DISTINCT FROM d.supplier_address
        AND f.supplier_city IS NOT DISTINCT FROM d.supplier_city
        AND f.supplier_country IS NOT DISTINCT FROM d.supplier_country)
FROM dim_supplier d WHERE d.supplier_key IN (SELECT supplier_key FROM dim_supplier GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'store', d.store_id, d.store_key,
    (SELECT count(*) FROM flat f WHERE f.store_name IS NOT DISTINCT FROM d.store_name
        AND f.store_location IS NOT DISTINCT FROM d.store_location
        AND f.store_city IS NOT DISTINCT FROM d.store_city
        AND f.store_state IS NOT DISTINCT FROM d.store_state
        AND f.store_country IS NOT DISTINCT FROM d.store_country
        AND f.store_phone IS NOT DISTINCT FROM d.store_phone
        AND f.store_email IS NOT DISTINCT FROM d.store_email)
FROM dim_store d WHERE d.store_key IN (SELECT store_key FROM dim_store GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'product', d.product_id, d.product_key,
    (SELECT count(*) FROM flat f WHERE f.sale_product_id IS NOT DISTINCT FROM d.sale_product_id
        AND f.product_name IS NOT DISTINCT FROM d.product_name
        AND f.product_category IS NOT DISTINCT FROM d.product_category
        AND f.product_price IS NOT DISTINCT FROM d.product_price
        AND f.product_quantity IS NOT DISTINCT FROM d.product_quantity
        AND f.pet_category IS NOT DISTINCT FROM d.pet_category
        AND f.product_weight IS NOT DISTINCT FROM d.product_weight
        AND f.product_color IS NOT DISTINCT FROM d.product_color
        AND f.product_size IS NOT DISTINCT FROM d.product_size
        AND f.product_brand IS NOT DISTINCT FROM d.product_brand
        AND f.product_material IS NOT DISTINCT FROM d.product_material
        AND f.product_description IS NOT DISTINCT FROM d.product_description
        AND f.product_rating IS NOT DISTINCT FROM d.product_rating
        AND f.product_reviews IS NOT DISTINCT FROM d.product_reviews
        AND f.product_release_date IS NOT DISTINCT FROM d.product_release_date
        AND f.product_expiry_date IS NOT DISTINCT FROM d.product_expiry_date
        AND f.supplier_name IS NOT DISTINCT FROM d.supplier_name
        AND f.supplier_contact IS NOT DISTINCT FROM d.supplier_contact
        AND f.supplier_email IS NOT DISTINCT FROM d.supplier_email
        AND f.supplier_phone IS NOT DISTINCT FROM d.supplier_phone
        AND f.supplier_address IS NOT DISTINCT FROM d.supplier_address
        AND f.supplier_city IS NOT DISTINCT FROM d.supplier_city
        AND f.supplier_country IS NOT DISTINCT FROM d.supplier_country)
FROM dim_product d WHERE d.product_key IN (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1)
