-- Monthly revenue over the last three calendar years with month-over-month growth.
WITH monthly AS (
    SELECT d."Year", d."Month", SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
    WHERE d."Year" >= (SELECT max("Year") FROM dim_date) - 2
    GROUP BY 1, 2
), lagged AS (
    SELECT *, lag(rev) OVER (ORDER BY "Year", "Month") AS prev FROM monthly
)
SELECT "Year", "Month", "Year"::VARCHAR || '-' || lpad("Month"::VARCHAR, 2, '0') AS YearMonth,
       CAST(rev AS DOUBLE) AS MonthlySales, CAST(prev AS DOUBLE) AS PreviousMonthSales,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(ROUND(CAST((CAST(rev AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100
                 AS DECIMAL(38,12)), 2) AS DOUBLE) END AS MoMGrowthRate
FROM lagged
