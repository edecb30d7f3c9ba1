-- The report_supplier_sales table as defined above.
SELECT * FROM report_supplier_sales
