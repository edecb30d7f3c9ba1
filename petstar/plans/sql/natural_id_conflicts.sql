-- Sender ids carrying more than one member tuple.
SELECT 'customer' AS entity, sale_customer_id AS sender_id, CAST(count(*) AS BIGINT) AS members, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT sale_customer_id, count(*) AS n FROM flat WHERE sale_customer_id IS NOT NULL
      GROUP BY sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed)
GROUP BY sale_customer_id HAVING count(*) > 1
UNION ALL
SELECT 'seller', sale_seller_id, count(*), sum(n)
FROM (SELECT sale_seller_id, count(*) AS n FROM flat WHERE sale_seller_id IS NOT NULL
      GROUP BY sale_seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code)
GROUP BY sale_seller_id HAVING count(*) > 1
UNION ALL
SELECT 'product', sale_product_id, count(*), sum(n)
FROM (SELECT sale_product_id, count(*) AS n FROM flat WHERE sale_product_id IS NOT NULL
      GROUP BY sale_product_id, product_name, product_category, product_price, product_quantity, pet_category,
        product_weight, product_color, product_size, product_brand, product_material, product_description,
        product_rating, product_reviews, product_release_date, product_expiry_date, supplier_name,
        supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country)
GROUP BY sale_product_id HAVING count(*) > 1
