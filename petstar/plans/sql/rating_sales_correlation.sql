-- Pearson correlation of rating and quantity over the mart, 0.0 when undefined.
SELECT rating_sales_correlation FROM correlation
