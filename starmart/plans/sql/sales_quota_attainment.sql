-- Yearly revenue of each salesperson against the quota, ranked within the home territory.
WITH yearly AS (
    SELECT f.SalesPersonKey, d."Year", SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
    WHERE f.SalesPersonKey IN (SELECT SalesPersonKey FROM dim_salesperson)
    GROUP BY 1, 2
)
SELECT y."Year", y.SalesPersonKey, s.SalesPersonName, s.TerritoryID, CAST(y.rev AS DOUBLE) AS TotalRevenue, s.SalesQuota,
       CASE WHEN s.SalesQuota IS NULL OR s.SalesQuota = 0 THEN NULL
            ELSE CAST(ROUND(CAST(CAST(y.rev AS DOUBLE) / s.SalesQuota * 100 AS DECIMAL(38,12)), 2) AS DOUBLE) END
           AS AttainmentPct,
       CAST(dense_rank() OVER (PARTITION BY y."Year", s.TerritoryID ORDER BY y.rev DESC) AS INTEGER) AS TerritoryRank
FROM yearly y JOIN dim_salesperson s ON y.SalesPersonKey = s.SalesPersonKey
