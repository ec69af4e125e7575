-- Monthly revenue against the three-month moving mean, labelled spike, drop or normal.
WITH monthly AS (
    SELECT d."Year", d."Month", SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
    GROUP BY 1, 2
), framed AS (
    SELECT *, SUM(rev) OVER w AS wsum, count(*) OVER w AS wn
    FROM monthly WINDOW w AS (ORDER BY "Year", "Month" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT "Year", "Month", "Year"::VARCHAR || '-' || lpad("Month"::VARCHAR, 2, '0') AS YearMonth,
       CAST(rev AS DOUBLE) AS MonthlySales,
       CAST(ROUND(CAST(CAST(wsum AS DOUBLE) / wn AS DECIMAL(38,12)), 2) AS DOUBLE) AS MovingAverage,
       CASE WHEN rev * wn > wsum THEN 'Sales Spike' WHEN rev * wn < wsum THEN 'Sales Drop' ELSE 'Normal' END AS SalesTrend
FROM framed
