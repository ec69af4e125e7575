-- Salespeople whose revenue in an order territory is above the territory's mean.
WITH totals AS (
    SELECT s.SalesPersonKey, s.SalesPersonName, t.TerritoryKey, t.Territory,
           SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_salesperson s ON f.SalesPersonKey = s.SalesPersonKey
    JOIN dim_territory t ON f.TerritoryKey = t.TerritoryKey
    GROUP BY 1, 2, 3, 4
), stats AS (
    SELECT *, SUM(rev) OVER (PARTITION BY TerritoryKey) AS tsum, count(*) OVER (PARTITION BY TerritoryKey) AS tn
    FROM totals
)
SELECT SalesPersonName, Territory, CAST(rev AS DOUBLE) AS TotalRevenue,
       CAST(tsum AS DOUBLE) / tn AS TerritoryAverageRevenue
FROM stats WHERE rev * tn > tsum
