-- Orders whose conformed lines have no conformed header.
SELECT d.SalesOrderID, CAST(count(*) AS BIGINT) AS line_count,
       CAST(SUM(CAST(d.LineTotal AS DECIMAL(38,6))) AS DOUBLE) AS line_revenue, max(d.ModifiedDate) AS latest_modified
FROM c_sales_order_detail d
WHERE NOT EXISTS (SELECT 1 FROM c_sales_order_header h WHERE h.SalesOrderID = d.SalesOrderID)
GROUP BY 1
