-- Lifetime revenue of every customer, its share and the running share by revenue descending.
WITH per_customer AS (
    SELECT c.CustomerKey, c.CustomerName, SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
    GROUP BY 1, 2
), shares AS (
    SELECT *, SUM(rev) OVER () AS total,
           SUM(rev) OVER (ORDER BY rev DESC, CustomerKey ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM per_customer
)
SELECT CustomerKey, CustomerName, CAST(rev AS DOUBLE) AS LifetimeRevenue,
       CAST(ROUND(CAST(CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS DECIMAL(38,12)), 2) AS DOUBLE) AS RevenuePercentage,
       CAST(ROUND(CAST(CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS DECIMAL(38,12)), 2) AS DOUBLE) AS CumulativeRevenuePercentage
FROM shares
