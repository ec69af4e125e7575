-- Revenue per year and category with each category's share of the year.
WITH yearly AS (
    SELECT d."Year", p.Category, SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey JOIN dim_date d ON f.DateKey = d.DateKey
    GROUP BY 1, 2
)
SELECT "Year", Category, CAST(rev AS DOUBLE) AS TotalRevenue,
       CAST(ROUND(CAST(CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY "Year") AS DOUBLE) * 100
            AS DECIMAL(38,12)), 2) AS DOUBLE) AS RevenuePercentage
FROM yearly
