-- Monthly profit per category, each line at the cost of the product version in force when it was ordered.
WITH versions AS (
    SELECT ProductID, StandardCost, ModifiedDate,
           row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate NULLS FIRST) AS version
    FROM (
        SELECT * FROM product
        QUALIFY row_number() OVER (PARTITION BY ProductID, ModifiedDate ORDER BY rowguid DESC NULLS LAST,
            nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None') DESC NULLS LAST,
            nullif(nullif(nullif(nullif(trim(ProductNumber, ' '), ''), 'NULL'), 'null'), 'None') DESC NULLS LAST,
            MakeFlag DESC NULLS LAST, FinishedGoodsFlag DESC NULLS LAST,
            lower(nullif(nullif(nullif(nullif(trim(Color, ' '), ''), 'NULL'), 'null'), 'None')) DESC NULLS LAST,
            SafetyStockLevel DESC NULLS LAST, ReorderPoint DESC NULLS LAST, StandardCost DESC NULLS LAST) = 1
    )
), lines AS (
    SELECT f.SalesOrderID, f.SalesOrderDetailID, d."Year", d."Month", p.Category, f.LineTotal, f.OrderQty,
           coalesce(max_by(v.StandardCost, v.version) FILTER (WHERE v.ModifiedDate <= h.OrderDate),
                    min_by(v.StandardCost, v.version)) AS UnitCost
    FROM fact_sales f
    JOIN dim_product p ON f.ProductKey = p.ProductKey
    JOIN dim_date d ON f.DateKey = d.DateKey
    JOIN c_sales_order_header h ON f.SalesOrderID = h.SalesOrderID
    JOIN versions v ON f.ProductKey = v.ProductID
    GROUP BY ALL
), monthly AS (
    SELECT "Year", "Month", Category, SUM(CAST(LineTotal AS DECIMAL(38,6))) AS rev,
           SUM(OrderQty * CAST(UnitCost AS DECIMAL(38,6))) AS cost
    FROM lines GROUP BY 1, 2, 3
)
SELECT "Year", "Month", Category, CAST(rev AS DOUBLE) AS TotalRevenue, CAST(cost AS DOUBLE) AS TotalCost,
       CAST(rev - cost AS DOUBLE) AS TotalProfit,
       CASE WHEN rev = 0 THEN NULL ELSE CAST(ROUND(CAST(CAST(rev - cost AS DOUBLE) / CAST(rev AS DOUBLE) * 100
            AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ProfitMargin
FROM monthly
