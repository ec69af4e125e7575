-- Customers whose yearly revenue quartile rose over their previous active year.
WITH yearly AS (
    SELECT d."Year", c.CustomerKey, c.CustomerName, SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS rev
    FROM fact_sales f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey JOIN dim_date d ON f.DateKey = d.DateKey
    GROUP BY 1, 2, 3
), tiled AS (
    SELECT *, CAST(ntile(4) OVER (PARTITION BY "Year" ORDER BY rev, CustomerKey) AS INTEGER) AS seg FROM yearly
), lagged AS (
    SELECT *, lag(seg) OVER (PARTITION BY CustomerKey ORDER BY "Year") AS prev FROM tiled
)
SELECT "Year", CustomerName, prev AS PreviousSegment, seg AS CustomerSegment, CAST(rev AS DOUBLE) AS TotalRevenue
FROM lagged WHERE prev IS NOT NULL AND seg > prev
