-- Yearly revenue per territory and growth over the territory's previous year present.
WITH yearly AS (
    SELECT t.TerritoryKey, t.Territory, d."Year", SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_territory t ON f.TerritoryKey = t.TerritoryKey JOIN dim_date d ON f.DateKey = d.DateKey
    GROUP BY 1, 2, 3
), lagged AS (
    SELECT *, lag(rev) OVER (PARTITION BY TerritoryKey ORDER BY "Year") AS prev FROM yearly
)
SELECT "Year", Territory, CAST(rev AS DOUBLE) AS TotalRevenue, CAST(prev AS DOUBLE) AS PreviousYearRevenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(ROUND(CAST((CAST(rev AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100
                 AS DECIMAL(38,12)), 2) AS DOUBLE) END AS YoYGrowthRate
FROM lagged
