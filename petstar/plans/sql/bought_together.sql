-- Every pair of products of every customer.
, bought AS (SELECT DISTINCT customer_id, product_id FROM fact_sales),
customers_of AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, ca.customers AS customers_a, cb.customers AS customers_b, count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (ca.customers * cb.customers) AS lift
FROM bought a JOIN bought b ON b.customer_id = a.customer_id AND b.product_id > a.product_id
JOIN customers_of ca ON ca.product_id = a.product_id JOIN customers_of cb ON cb.product_id = b.product_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3 AND count(*) * (SELECT count(DISTINCT customer_id) FROM bought) > ca.customers * cb.customers
