-- The twenty-two gold checks with their offender counts.
SELECT "check", CAST(n AS BIGINT) AS invalid_count, n = 0 AS passed FROM (
    SELECT 'null_key:dim_customer.CustomerKey' AS "check", count(*) FILTER (WHERE CustomerKey IS NULL) AS n FROM dim_customer
    UNION ALL SELECT 'duplicate_key:dim_customer.CustomerKey', count(*) FROM (SELECT CustomerKey FROM dim_customer GROUP BY CustomerKey HAVING count(*) > 1)
    UNION ALL SELECT 'null_key:dim_product.ProductKey' AS "check", count(*) FILTER (WHERE ProductKey IS NULL) AS n FROM dim_product
    UNION ALL SELECT 'duplicate_key:dim_product.ProductKey', count(*) FROM (SELECT ProductKey FROM dim_product GROUP BY ProductKey HAVING count(*) > 1)
    UNION ALL SELECT 'null_key:dim_territory.TerritoryKey' AS "check", count(*) FILTER (WHERE TerritoryKey IS NULL) AS n FROM dim_territory
    UNION ALL SELECT 'duplicate_key:dim_territory.TerritoryKey', count(*) FROM (SELECT TerritoryKey FROM dim_territory GROUP BY TerritoryKey HAVING count(*) > 1)
    UNION ALL SELECT 'null_key:dim_salesperson.SalesPersonKey' AS "check", count(*) FILTER (WHERE SalesPersonKey IS NULL) AS n FROM dim_salesperson
    UNION ALL SELECT 'duplicate_key:dim_salesperson.SalesPersonKey', count(*) FROM (SELECT SalesPersonKey FROM dim_salesperson GROUP BY SalesPersonKey HAVING count(*) > 1)
    UNION ALL SELECT 'null_key:dim_date.DateKey' AS "check", count(*) FILTER (WHERE DateKey IS NULL) AS n FROM dim_date
    UNION ALL SELECT 'duplicate_key:dim_date.DateKey', count(*) FROM (SELECT DateKey FROM dim_date GROUP BY DateKey HAVING count(*) > 1)
    UNION ALL SELECT 'not_null:fact_sales.SalesOrderID', count(*) FILTER (WHERE SalesOrderID IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:fact_sales.SalesOrderDetailID', count(*) FILTER (WHERE SalesOrderDetailID IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:fact_sales.DateKey', count(*) FILTER (WHERE DateKey IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:fact_sales.CustomerKey', count(*) FILTER (WHERE CustomerKey IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:fact_sales.ProductKey', count(*) FILTER (WHERE ProductKey IS NULL) FROM fact_sales
    UNION ALL SELECT 'positive:fact_sales.OrderQty', count(*) FILTER (WHERE OrderQty IS NULL OR OrderQty <= 0) FROM fact_sales
    UNION ALL SELECT 'non_negative:fact_sales.LineTotal', count(*) FILTER (WHERE LineTotal < 0) FROM fact_sales
    UNION ALL SELECT 'orphan:fact_sales.CustomerKey', count(DISTINCT f.CustomerKey) FROM fact_sales f WHERE f.CustomerKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.CustomerKey = f.CustomerKey)
    UNION ALL SELECT 'orphan:fact_sales.ProductKey', count(DISTINCT f.ProductKey) FROM fact_sales f WHERE f.ProductKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.ProductKey = f.ProductKey)
    UNION ALL SELECT 'orphan:fact_sales.DateKey', count(DISTINCT f.DateKey) FROM fact_sales f WHERE f.DateKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.DateKey = f.DateKey)
    UNION ALL SELECT 'orphan:fact_sales.TerritoryKey', count(DISTINCT f.TerritoryKey) FROM fact_sales f WHERE f.TerritoryKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_territory d WHERE d.TerritoryKey = f.TerritoryKey)
    UNION ALL SELECT 'orphan:fact_sales.SalesPersonKey', count(DISTINCT f.SalesPersonKey) FROM fact_sales f WHERE f.SalesPersonKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_salesperson d WHERE d.SalesPersonKey = f.SalesPersonKey)
)
