-- Each day beside its store's 28 days before.
, store_days AS (
    SELECT store_id, unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT store_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS day FROM fact_sales) GROUP BY store_id
),
revenues AS (
    SELECT d.store_id, d.sale_date, CAST(coalesce(sum(CAST(s.sale_total_price AS DECIMAL(12,2))), 0) AS DECIMAL(18,4)) AS revenue
    FROM store_days d LEFT JOIN fact_sales s ON s.store_id = d.store_id AND s.date_id = CAST(strftime(d.sale_date, '%Y%m%d') AS INT)
    GROUP BY 1, 2
),
usual AS (
    SELECT d.store_id, d.sale_date, any_value(d.revenue) AS revenue, median(b.revenue) AS usual_revenue, list(b.revenue) AS before
    FROM revenues d JOIN revenues b ON b.store_id = d.store_id AND b.sale_date < d.sale_date AND b.sale_date >= d.sale_date - INTERVAL 28 DAY
    GROUP BY 1, 2 HAVING count(*) = 28
),
spreads AS (
    SELECT store_id, sale_date, any_value(revenue) AS revenue, any_value(usual_revenue) AS usual_revenue, median(abs(x - usual_revenue)) AS spread
    FROM (SELECT *, unnest(before) AS x FROM usual) GROUP BY 1, 2
)
SELECT store_id, sale_date, CAST(revenue AS DOUBLE) AS revenue, CAST(usual_revenue AS DOUBLE) AS usual_revenue, CAST(spread AS DOUBLE) AS spread
FROM spreads WHERE spread > 0 AND abs(revenue - usual_revenue) > 5 * spread
