-- Mean days between a customer's consecutive purchases, pooled per lifetime-value segment.
WITH triples AS (
    SELECT DISTINCT f.CustomerKey, CAST(d.OrderDate AS DATE) AS dt, f.LineTotal
    FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
), gaps AS (
    SELECT CustomerKey, dt - lag(dt) OVER (PARTITION BY CustomerKey ORDER BY dt) AS gap,
           SUM(CAST(LineTotal AS DECIMAL(38,6))) OVER (PARTITION BY CustomerKey) AS value
    FROM triples
)
SELECT CASE WHEN value >= 10000 THEN 'High Value' WHEN value >= 5000 THEN 'Medium Value' ELSE 'Low Value' END
           AS CustomerSegment,
       CAST(ROUND(CAST(CAST(SUM(gap) AS DOUBLE) / count(gap) AS DECIMAL(38,12)), 2) AS DOUBLE) AS AvgDaysBetweenPurchases
FROM gaps
GROUP BY 1
HAVING count(gap) > 0
