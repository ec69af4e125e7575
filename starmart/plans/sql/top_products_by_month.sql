-- Each month's products with dense revenue rank at most 10, ties kept.
WITH monthly AS (
    SELECT d."Year", d."Month", p.ProductKey, p.ProductName, SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey JOIN dim_date d ON f.DateKey = d.DateKey
    GROUP BY 1, 2, 3, 4
), ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY "Year", "Month" ORDER BY rev DESC) AS INTEGER) AS RevenueRank
    FROM monthly
)
SELECT "Year", "Month", ProductKey, ProductName, CAST(rev AS DOUBLE) AS MonthlyRevenue, RevenueRank
FROM ranked WHERE RevenueRank <= 10
