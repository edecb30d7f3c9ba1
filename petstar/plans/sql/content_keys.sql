-- Content keys of every staged row: SHA-256 of the ||-joined column texts.
SELECT f.source_file, f.id, c.customer_key, se.seller_key, su.supplier_key, st.store_key, p.product_key
FROM flat f
JOIN (SELECT DISTINCT customer_key, sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed FROM dim_customer) c
    ON c.sale_customer_id IS NOT DISTINCT FROM f.sale_customer_id
    AND c.customer_first_name IS NOT DISTINCT FROM f.customer_first_name
    AND c.customer_last_name IS NOT DISTINCT FROM f.customer_last_name
    AND c.customer_age IS NOT DISTINCT FROM f.customer_age
    AND c.customer_email IS NOT DISTINCT FROM f.customer_email
    AND c.customer_country IS NOT DISTINCT FROM f.customer_country
    AND c.customer_postal_code IS NOT DISTINCT FROM f.customer_postal_code
    AND c.customer_pet_type IS NOT DISTINCT FROM f.customer_pet_type
    AND c.customer_pet_name IS NOT DISTINCT FROM f.customer_pet_name
    AND c.customer_pet_breed IS NOT DISTINCT FROM f.customer_pet_breed
JOIN dim_seller se ON se.sale_seller_id IS NOT DISTINCT FROM f.sale_seller_id
    AND se.seller_first_name IS NOT DISTINCT FROM f.seller_first_name
    AND se.seller_last_name IS NOT DISTINCT FROM f.seller_last_name
    AND se.seller_email IS NOT DISTINCT FROM f.seller_email
    AND se.seller_country IS NOT DISTINCT FROM f.seller_country
    AND se.seller_postal_code IS NOT DISTINCT FROM f.seller_postal_code
JOIN dim_supplier su ON su.supplier_name IS NOT DISTINCT FROM f.supplier_name
    AND su.supplier_contact IS NOT DISTINCT FROM f.supplier_contact
    AND su.supplier_email IS NOT DISTINCT FROM f.supplier_email
    AND su.supplier_phone IS NOT DISTINCT FROM f.supplier_phone
    AND su.supplier_address IS NOT DISTINCT FROM f.supplier_address
    AND su.supplier_city IS NOT DISTINCT FROM f.supplier_city
    AND su.supplier_country IS NOT DISTINCT FROM f.supplier_country
JOIN dim_store st ON st.store_name IS NOT DISTINCT FROM f.store_name
    AND st.store_location IS NOT DISTINCT FROM f.store_location
    AND st.store_city IS NOT DISTINCT FROM f.store_city
    AND st.store_state IS NOT DISTINCT FROM f.store_state
    AND st.store_country IS NOT DISTINCT FROM f.store_country
    AND st.store_phone IS NOT DISTINCT FROM f.store_phone
    AND st.store_email IS NOT DISTINCT FROM f.store_email
JOIN dim_product p ON p.sale_product_id IS NOT DISTINCT FROM f.sale_product_id
    AND p.product_name IS NOT DISTINCT FROM f.product_name
    AND p.product_category IS NOT DISTINCT FROM f.product_category
    AND p.product_price IS NOT DISTINCT FROM f.product_price
    AND p.product_quantity IS NOT DISTINCT FROM f.product_quantity
    AND p.pet_category IS NOT DISTINCT FROM f.pet_category
    AND p.product_weight IS NOT DISTINCT FROM f.product_weight
    AND p.product_color IS NOT DISTINCT FROM f.product_color
    AND p.product_size IS NOT DISTINCT FROM f.product_size
    AND p.product_brand IS NOT DISTINCT FROM f.product_brand
    AND p.product_material IS NOT DISTINCT FROM f.product_material
    AND p.product_description IS NOT DISTINCT FROM f.product_description
    AND p.product_rating IS NOT DISTINCT FROM f.product_rating
    AND p.product_reviews IS NOT DISTINCT FROM f.product_reviews
    AND p.product_release_date IS NOT DISTINCT FROM f.product_release_date
    AND p.product_expiry_date IS NOT DISTINCT FROM f.product_expiry_date
    AND p.supplier_name IS NOT DISTINCT FROM f.supplier_name
    AND p.supplier_contact IS NOT DISTINCT FROM f.supplier_contact
    AND p.supplier_email IS NOT DISTINCT FROM f.supplier_email
    AND p.supplier_phone IS NOT DISTINCT FROM f.supplier_phone
    AND p.supplier_address IS NOT DISTINCT FROM f.supplier_address
    AND p.supplier_city IS NOT DISTINCT FROM f.supplier_city
    AND p.supplier_country IS NOT DISTINCT FROM f.supplier_country
