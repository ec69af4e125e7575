-- Distinct orders, last purchase, days since it and a churn-risk label per buying customer.
WITH anchor AS (SELECT CAST(max(OrderDate) AS DATE) AS a FROM dim_date),
per_customer AS (
    SELECT f.CustomerKey, CAST(count(DISTINCT f.SalesOrderID) AS BIGINT) AS PurchaseFrequency,
           CAST(strptime(CAST(max(f.DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS LastPurchaseDate
    FROM fact_sales f WHERE f.DateKey IN (SELECT DateKey FROM dim_date)
    GROUP BY 1
)
SELECT c.CustomerKey, c.CustomerName, p.PurchaseFrequency, p.LastPurchaseDate,
       CAST(anchor.a - p.LastPurchaseDate AS INTEGER) AS DaysSinceLastPurchase,
       CASE WHEN anchor.a - p.LastPurchaseDate > 365 THEN 'High Risk'
            WHEN anchor.a - p.LastPurchaseDate > 180 THEN 'Medium Risk' ELSE 'Low Risk' END AS ChurnRisk
FROM per_customer p JOIN dim_customer c ON p.CustomerKey = c.CustomerKey, anchor
