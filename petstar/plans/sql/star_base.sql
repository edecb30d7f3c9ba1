-- Reference definitions of the flat rows, the star and the mart over the
-- staging_sales table, written as plain SQL (DuckDB dialect). Each query file
-- of this folder is appended to this WITH list. Members join on every natural
-- column with null-safe equality, the brute-force form of member identity.
WITH flat AS (
    SELECT
        source_file, id, customer_first_name, customer_last_name, customer_age, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed,
        seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code,
        product_name, product_category, CAST(product_price AS DOUBLE) AS product_price, product_quantity,
        sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity,
        CAST(sale_total_price AS DOUBLE) AS sale_total_price,
        store_name, store_location, store_city, store_state, store_country, store_phone, store_email,
        pet_category, CAST(product_weight AS DOUBLE) AS product_weight, product_color, product_size,
        product_brand, product_material, product_description, CAST(product_rating AS DOUBLE) AS product_rating,
        product_reviews, product_release_date, product_expiry_date,
        supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city,
        supplier_country
    FROM staging_sales
),
customer_members AS (
    SELECT DISTINCT sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
    FROM flat
),
dim_customer AS (
    SELECT customer_key, sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed,
        CAST(row_number() OVER (ORDER BY customer_email ASC NULLS LAST, sale_customer_id ASC NULLS LAST,
                                customer_key ASC NULLS LAST) AS BIGINT) AS customer_id
    FROM (
        SELECT sha256(concat_ws('||',
                coalesce(CAST(sale_customer_id AS VARCHAR), '__NULL__'), coalesce(customer_first_name, '__NULL__'),
                coalesce(customer_last_name, '__NULL__'), coalesce(CAST(customer_age AS VARCHAR), '__NULL__'),
                coalesce(customer_email, '__NULL__'), coalesce(customer_country, '__NULL__'),
                coalesce(customer_postal_code, '__NULL__'), coalesce(customer_pet_type, '__NULL__'),
                coalesce(customer_pet_name, '__NULL__'), coalesce(customer_pet_breed, '__NULL__'))) AS customer_key, *
        FROM customer_members
    )
),
seller_members AS (
    SELECT DISTINCT sale_seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code
    FROM flat
),
dim_seller AS (
    SELECT seller_key, sale_seller_id, seller_first_name, seller_last_name, seller_email, seller_country,
        seller_postal_code,
        CAST(row_number() OVER (ORDER BY seller_email ASC NULLS LAST, sale_seller_id ASC NULLS LAST,
                                seller_key ASC NULLS LAST) AS BIGINT) AS seller_id
    FROM (
        SELECT sha256(concat_ws('||',
                coalesce(CAST(sale_seller_id AS VARCHAR), '__NULL__'), coalesce(seller_first_name, '__NULL__'),
                coalesce(seller_last_name, '__NULL__'), coalesce(seller_email, '__NULL__'),
                coalesce(seller_country, '__NULL__'), coalesce(seller_postal_code, '__NULL__'))) AS seller_key, *
        FROM seller_members
    )
),
supplier_members AS (
    SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
        supplier_city, supplier_country
    FROM flat
),
dim_supplier AS (
    SELECT supplier_key, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
        supplier_city, supplier_country,
        CAST(row_number() OVER (ORDER BY supplier_name ASC NULLS LAST, supplier_email ASC NULLS LAST,
                                supplier_key ASC NULLS LAST) AS BIGINT) AS supplier_id
    FROM (
        SELECT sha256(concat_ws('||',
                coalesce(supplier_name, '__NULL__'), coalesce(supplier_contact, '__NULL__'),
                coalesce(supplier_email, '__NULL__'), coalesce(supplier_phone, '__NULL__'),
                coalesce(supplier_address, '__NULL__'), coalesce(supplier_city, '__NULL__'),
                coalesce(supplier_country, '__NULL__'))) AS supplier_key, *
        FROM supplier_members
    )
),
store_members AS (
    SELECT DISTINCT store_name, store_location, store_city, store_state, store_country, store_phone, store_email
    FROM flat
),
dim_store AS (
    SELECT store_key, store_name, store_location, store_city, store_state, store_country, store_phone, store_email,
        CAST(row_number() OVER (ORDER BY store_name ASC NULLS LAST, store_city ASC NULLS LAST,
                                store_key ASC NULLS LAST) AS BIGINT) AS store_id
    FROM (
        SELECT sha256(concat_ws('||',
                coalesce(store_name, '__NULL__'), coalesce(store_location, '__NULL__'),
                coalesce(store_city, '__NULL__'), coalesce(store_state, '__NULL__'),
                coalesce(store_country, '__NULL__'), coalesce(store_phone, '__NULL__'),
                coalesce(store_email, '__NULL__'))) AS store_key, *
        FROM store_members
    )
),
dim_product_category AS (
    SELECT product_category, pet_category,
        CAST(row_number() OVER (ORDER BY product_category ASC NULLS LAST, pet_category ASC NULLS LAST) AS BIGINT)
            AS product_category_id
    FROM (SELECT DISTINCT product_category, pet_category FROM flat)
),
product_members AS (
    SELECT DISTINCT sale_product_id, product_name, product_category, product_price, product_quantity, pet_category,
        product_weight, product_color, product_size, product_brand, product_material, product_description,
        product_rating, product_reviews, product_release_date, product_expiry_date,
        supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city,
        supplier_country
    FROM flat
),
dim_product AS (
    SELECT product_key, sale_product_id, product_name, product_category, product_price, product_quantity,
        pet_category, product_weight, product_color, product_size, product_brand, product_material,
        product_description, product_rating, product_reviews, product_release_date, product_expiry_date,
        supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city,
        supplier_country,
        CAST(row_number() OVER (ORDER BY product_name ASC NULLS LAST, sale_product_id ASC NULLS LAST,
                                product_key ASC NULLS LAST) AS BIGINT) AS product_id
    FROM (
        SELECT sha256(concat_ws('||',
                coalesce(CAST(sale_product_id AS VARCHAR), '__NULL__'), coalesce(product_name, '__NULL__'),
                coalesce(product_category, '__NULL__'), coalesce(CAST(product_price AS VARCHAR), '__NULL__'),
                coalesce(CAST(product_quantity AS VARCHAR), '__NULL__'), coalesce(pet_category, '__NULL__'),
                coalesce(CAST(product_weight AS VARCHAR), '__NULL__'), coalesce(product_color, '__NULL__'),
                coalesce(product_size, '__NULL__'), coalesce(product_brand, '__NULL__'),
                coalesce(product_material, '__NULL__'), coalesce(product_description, '__NULL__'),
                coalesce(CAST(product_rating AS VARCHAR), '__NULL__'),
                coalesce(CAST(product_reviews AS VARCHAR), '__NULL__'),
                coalesce(CAST(product_release_date AS VARCHAR), '__NULL__'),
                coalesce(CAST(product_expiry_date AS VARCHAR), '__NULL__'),
                coalesce(supplier_name, '__NULL__'), coalesce(supplier_contact, '__NULL__'),
                coalesce(supplier_email, '__NULL__'), coalesce(supplier_phone, '__NULL__'),
                coalesce(supplier_address, '__NULL__'), coalesce(supplier_city, '__NULL__'),
                coalesce(supplier_country, '__NULL__'))) AS product_key, *
        FROM product_members
    )
),
dim_date AS (
    SELECT sale_date,
        CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_id,
        CAST(year(sale_date) AS INTEGER) AS year_number,
        CAST(month(sale_date) AS INTEGER) AS month_number,
        monthname(sale_date) AS month_name,
        CAST(day(sale_date) AS INTEGER) AS day_of_month,
        CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week
    FROM (SELECT DISTINCT sale_date FROM flat WHERE sale_date IS NOT NULL)
),
fact_rows AS (
    SELECT f.source_file, f.id AS source_row_id, d.date_id, c.customer_id, se.seller_id, su.supplier_id,
        st.store_id, p.product_id, f.sale_quantity, f.sale_total_price
    FROM flat f
    JOIN dim_date d ON d.sale_date = f.sale_date
    JOIN dim_customer c ON c.sale_customer_id IS NOT DISTINCT FROM f.sale_customer_id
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
),
fact_sales AS (
    SELECT *, CAST(row_number() OVER (
            ORDER BY source_file ASC NULLS LAST, source_row_id ASC NULLS FIRST, date_id ASC NULLS LAST,
                customer_id ASC NULLS LAST, seller_id ASC NULLS LAST, supplier_id ASC NULLS LAST,
                store_id ASC NULLS LAST, product_id ASC NULLS LAST, sale_quantity ASC NULLS LAST,
                sale_total_price ASC NULLS LAST) AS BIGINT) AS sale_id
    FROM fact_rows
),
sales_mart AS (
    SELECT fs.sale_id, fs.source_file, fs.source_row_id, fs.sale_quantity, fs.sale_total_price,
        p.product_id, p.product_name, p.product_category, p.product_price, p.product_rating, p.product_reviews,
        c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_country,
        st.store_id, st.store_name, st.store_city, st.store_state, st.store_country,
        su.supplier_id, su.supplier_name, su.supplier_city, su.supplier_country,
        d.year_number, d.month_number, d.month_name
    FROM fact_sales fs
    JOIN dim_product p ON p.product_id = fs.product_id
    JOIN dim_customer c ON c.customer_id = fs.customer_id
    JOIN dim_store st ON st.store_id = fs.store_id
    JOIN dim_supplier su ON su.supplier_id = fs.supplier_id
    JOIN dim_date d ON d.date_id = fs.date_id
),
correlation AS (
    SELECT CASE WHEN var_pop(product_rating) > 0 AND var_pop(sale_quantity) > 0
                THEN covar_pop(product_rating, sale_quantity)
                     / (stddev_pop(product_rating) * stddev_pop(sale_quantity))
                ELSE 0.0 END AS rating_sales_correlation
    FROM sales_mart
    WHERE product_rating IS NOT NULL AND sale_quantity IS NOT NULL
),
report_product_sales AS (
    SELECT product_id, product_name, product_category,
        CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue,
        CAST(count(*) AS BIGINT) AS sales_count,
        avg(product_rating) AS avg_rating,
        CAST(max(product_reviews) AS BIGINT) AS reviews_count,
        CAST(dense_rank() OVER (ORDER BY sum(sale_quantity) DESC NULLS LAST) AS INTEGER) AS sales_rank
    FROM sales_mart
    GROUP BY product_id, product_name, product_category
),
report_customer_sales AS (
    SELECT customer_id, customer_first_name, customer_last_name, customer_email, customer_country,
        CAST(count(*) AS BIGINT) AS orders_count,
        CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_spent,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) / count(sale_total_price) AS avg_order_amount
    FROM sales_mart
    GROUP BY customer_id, customer_first_name, customer_last_name, customer_email, customer_country
),
report_time_sales AS (
    SELECT year_number, month_number, month_name,
        CAST(count(*) AS BIGINT) AS orders_count,
        CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) / count(sale_total_price) AS avg_order_amount
    FROM sales_mart
    GROUP BY year_number, month_number, month_name
),
report_store_sales AS (
    SELECT store_id, store_name, store_city, store_state, store_country,
        CAST(count(*) AS BIGINT) AS orders_count,
        CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) / count(sale_total_price) AS avg_order_amount
    FROM sales_mart
    GROUP BY store_id, store_name, store_city, store_state, store_country
),
report_supplier_sales AS (
    SELECT supplier_id, supplier_name, supplier_city, supplier_country,
        CAST(count(*) AS BIGINT) AS orders_count,
        CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue,
        CAST(sum(CAST(product_price AS DECIMAL(38, 2))) AS DOUBLE) / count(product_price) AS avg_product_price
    FROM sales_mart
    GROUP BY supplier_id, supplier_name, supplier_city, supplier_country
),
report_product_quality AS (
    SELECT product_id, product_name, product_category, product_rating,
        CAST(max(product_reviews) AS BIGINT) AS reviews_count,
        CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(CAST(sale_total_price AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue,
        (SELECT rating_sales_correlation FROM correlation) AS rating_sales_correlation
    FROM sales_mart
    GROUP BY product_id, product_name, product_category, product_rating
)
