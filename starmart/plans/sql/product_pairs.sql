-- Line pairs of one order with ProductKey1 < ProductKey2, counted by product names.
SELECT p1.ProductName AS Product1, p2.ProductName AS Product2, CAST(count(*) AS BIGINT) AS TimesPurchasedTogether
FROM fact_sales a
JOIN fact_sales b ON a.SalesOrderID = b.SalesOrderID AND a.ProductKey < b.ProductKey
JOIN dim_product p1 ON a.ProductKey = p1.ProductKey
JOIN dim_product p2 ON b.ProductKey = p2.ProductKey
GROUP BY 1, 2
