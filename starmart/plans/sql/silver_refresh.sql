-- Row counts of the published silver tables.
SELECT 'address' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_address
UNION ALL SELECT 'country_region' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_country_region
UNION ALL SELECT 'customer_account' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_customer_account
UNION ALL SELECT 'person' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_person
UNION ALL SELECT 'product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_product
UNION ALL SELECT 'product_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_product_category
UNION ALL SELECT 'product_subcategory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_product_subcategory
UNION ALL SELECT 'sales_order_detail' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_sales_order_detail
UNION ALL SELECT 'sales_order_header' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_sales_order_header
UNION ALL SELECT 'sales_person' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_sales_person
UNION ALL SELECT 'sales_territory' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_sales_territory
UNION ALL SELECT 'state_province' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_state_province
