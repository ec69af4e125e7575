-- Sales per period, territory and category with all subtotals, distinct counts taken from the lines.
WITH lines AS (
    SELECT f.*, strftime(strptime(CAST(f.DateKey AS VARCHAR), '%Y%m%d'), '%Y-%m') AS order_month,
           CAST(f.DateKey // 10000 AS VARCHAR) AS order_year, p.Category
    FROM fact_sales f LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
), grouped AS (
    SELECT CASE WHEN grouping(order_month) = 0 THEN order_month WHEN grouping(order_year) = 0 THEN order_year
                ELSE 'All' END AS Period,
           grouping(TerritoryKey) = 1 AS AllTerritories, TerritoryKey, grouping(Category) = 1 AS AllCategories, Category,
           CAST(SUM(CAST(LineTotal AS DECIMAL(38,6))) AS DOUBLE) AS Revenue, CAST(SUM(OrderQty) AS BIGINT) AS Units,
           count(DISTINCT SalesOrderID) AS Orders, count(DISTINCT CustomerKey) AS Customers
    FROM lines
    GROUP BY GROUPING SETS ((order_month), (order_year), ()), CUBE (TerritoryKey, Category)
)
SELECT Period, AllTerritories, g.TerritoryKey, t.Territory, AllCategories, Category, Revenue, Units, Orders, Customers
FROM grouped g LEFT JOIN dim_territory t ON g.TerritoryKey = t.TerritoryKey
