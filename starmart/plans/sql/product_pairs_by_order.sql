-- Pairs of distinct products with the number of orders that contain both.
WITH contains AS (
    SELECT DISTINCT f.SalesOrderID, f.ProductKey
    FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
), pairs AS (
    SELECT a.ProductKey AS ProductKey1, b.ProductKey AS ProductKey2, CAST(count(*) AS BIGINT) AS order_count
    FROM contains a JOIN contains b ON a.SalesOrderID = b.SalesOrderID AND a.ProductKey < b.ProductKey
    GROUP BY 1, 2
)
SELECT x.ProductKey1, x.ProductKey2, p1.ProductName AS ProductName1, p2.ProductName AS ProductName2, x.order_count
FROM pairs x JOIN dim_product p1 ON x.ProductKey1 = p1.ProductKey JOIN dim_product p2 ON x.ProductKey2 = p2.ProductKey
