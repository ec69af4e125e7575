-- Row counts of the published star tables.
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
UNION ALL SELECT 'dim_territory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_territory
UNION ALL SELECT 'dim_salesperson' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_salesperson
UNION ALL SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
