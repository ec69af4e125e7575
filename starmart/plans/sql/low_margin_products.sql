-- Products with revenue above 100000 and a rounded profit margin below 20.
WITH per_product AS (
    SELECT p.ProductKey, p.ProductName, SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev,
           SUM(f.OrderQty * CAST(p.StandardCost AS DECIMAL(38,6))) AS cost
    FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
    GROUP BY 1, 2
), margins AS (
    SELECT *, rev - cost AS profit,
           CASE WHEN rev = 0 THEN NULL ELSE CAST(ROUND(CAST(CAST(rev - cost AS DOUBLE) / CAST(rev AS DOUBLE) * 100
                AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ProfitMargin
    FROM per_product
)
SELECT ProductName, CAST(rev AS DOUBLE) AS TotalRevenue, CAST(cost AS DOUBLE) AS TotalCost,
       CAST(profit AS DOUBLE) AS TotalProfit, ProfitMargin
FROM margins WHERE rev > 100000 AND ProfitMargin < 20
