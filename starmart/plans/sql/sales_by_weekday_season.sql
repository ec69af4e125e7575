-- Revenue by weekday name and season of the order date.
SELECT d.WeekDay,
       CASE WHEN d."Month" IN (12, 1, 2) THEN 'Winter' WHEN d."Month" IN (3, 4, 5) THEN 'Spring'
            WHEN d."Month" IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS Season,
       CAST(SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS DOUBLE) AS TotalSales
FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY 1, 2
