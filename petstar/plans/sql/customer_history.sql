-- Every sale against every run of its customer.
, days AS (
    SELECT customer_email, CAST(changed_at AS DATE) AS day,
           {'first_name': first_name, 'last_name': last_name, 'birth_date': birth_date, 'country': country, 'postal_code': postal_code} AS profile
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_email, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_no DESC) = 1
),
runs AS (
    SELECT customer_email, day AS valid_from, CAST(lead(day) OVER of_customer - INTERVAL 1 DAY AS DATE) AS valid_to, profile
    FROM (
        SELECT * FROM days
        WINDOW of_customer AS (PARTITION BY customer_email ORDER BY day)
        QUALIFY row_number() OVER of_customer = 1 OR profile IS DISTINCT FROM lag(profile) OVER of_customer
    )
    WINDOW of_customer AS (PARTITION BY customer_email ORDER BY day)
)
SELECT r.customer_email, r.valid_from, r.valid_to, r.profile.first_name AS first_name, r.profile.last_name AS last_name,
       r.profile.birth_date AS birth_date, r.profile.country AS country, r.profile.postal_code AS postal_code,
       count(s.source_file) AS sales_count, CAST(sum(s.sale_total_price) AS DOUBLE) AS revenue
FROM runs r LEFT JOIN staging_sales s
  ON s.customer_email = r.customer_email AND s.sale_date >= r.valid_from AND (r.valid_to IS NULL OR s.sale_date <= r.valid_to)
GROUP BY r.customer_email, r.valid_from, r.valid_to, r.profile
