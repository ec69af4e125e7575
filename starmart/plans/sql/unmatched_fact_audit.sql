-- Fact rows whose key matches no dimension row, per dimension; null keys never match.
SELECT 'dim_customer' AS dimension, CAST(count(*) AS BIGINT) AS unmatched_rows FROM fact_sales f
    WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.CustomerKey = f.CustomerKey)
UNION ALL SELECT 'dim_product', count(*) FROM fact_sales f
    WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.ProductKey = f.ProductKey)
UNION ALL SELECT 'dim_date', count(*) FROM fact_sales f
    WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.DateKey = f.DateKey)
UNION ALL SELECT 'dim_territory', count(*) FROM fact_sales f
    WHERE NOT EXISTS (SELECT 1 FROM dim_territory d WHERE d.TerritoryKey = f.TerritoryKey)
UNION ALL SELECT 'dim_salesperson', count(*) FROM fact_sales f
    WHERE NOT EXISTS (SELECT 1 FROM dim_salesperson d WHERE d.SalesPersonKey = f.SalesPersonKey)
