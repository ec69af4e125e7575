-- Quintile scores on recency, frequency and monetary value, with the named segment (as of today).
WITH per_customer AS (
    SELECT c.CustomerKey, c.CustomerName,
           CAST(CURRENT_DATE - CAST(max(d.OrderDate) AS DATE) AS INTEGER) AS Recency,
           CAST(count(DISTINCT f.SalesOrderID) AS BIGINT) AS Frequency,
           SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS mon
    FROM fact_sales f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey JOIN dim_date d ON f.DateKey = d.DateKey
    GROUP BY 1, 2
), scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY Recency DESC, CustomerKey) AS INTEGER) AS R,
           CAST(ntile(5) OVER (ORDER BY Frequency, CustomerKey) AS INTEGER) AS F,
           CAST(ntile(5) OVER (ORDER BY mon, CustomerKey) AS INTEGER) AS M
    FROM per_customer
)
SELECT CustomerKey, CustomerName, Recency, Frequency, CAST(mon AS DOUBLE) AS Monetary,
       R AS RecencyScore, F AS FrequencyScore, M AS MonetaryScore, R::VARCHAR || F::VARCHAR || M::VARCHAR AS RFMScore,
       CASE WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'Champions'
            WHEN M >= 4 AND F >= 3 THEN 'Loyal Customers'
            WHEN R >= 4 AND F <= 2 THEN 'New Customers'
            WHEN R <= 2 AND F >= 3 THEN 'At Risk'
            WHEN R <= 2 AND F <= 2 AND M <= 2 THEN 'Lost Customers'
            ELSE 'Potential Customers' END AS CustomerSegment
FROM scored
