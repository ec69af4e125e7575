-- Customers who bought, but not within the twelve months up to the latest order date.
WITH anchor AS (SELECT CAST(max(OrderDate) AS DATE) AS a FROM dim_date),
last_purchase AS (
    SELECT f.CustomerKey, max(CAST(strptime(CAST(f.DateKey AS VARCHAR), '%Y%m%d') AS DATE)) AS last_date
    FROM fact_sales f WHERE f.CustomerKey IS NOT NULL GROUP BY 1
)
SELECT c.CustomerKey, c.CustomerName
FROM last_purchase l JOIN dim_customer c ON l.CustomerKey = c.CustomerKey, anchor
WHERE l.last_date IS NULL OR l.last_date < CAST(anchor.a - INTERVAL 12 MONTH AS DATE)
