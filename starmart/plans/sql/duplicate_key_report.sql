-- Per raw table: rows, distinct rows and distinct conform keys.
SELECT 'address' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM address)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT AddressID FROM address)) AS BIGINT) AS distinct_keys FROM address
UNION ALL SELECT 'country_region' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM country_region)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT upper(nullif(nullif(nullif(nullif(trim(CountryRegionCode, ' '), ''), 'NULL'), 'null'), 'None')) FROM country_region)) AS BIGINT) AS distinct_keys FROM country_region
UNION ALL SELECT 'customer_account' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customer_account)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT CustomerID FROM customer_account)) AS BIGINT) AS distinct_keys FROM customer_account
UNION ALL SELECT 'person' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM person)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT BusinessEntityID FROM person)) AS BIGINT) AS distinct_keys FROM person
UNION ALL SELECT 'product' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT ProductID FROM product)) AS BIGINT) AS distinct_keys FROM product
UNION ALL SELECT 'product_category' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product_category)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT ProductCategoryID FROM product_category)) AS BIGINT) AS distinct_keys FROM product_category
UNION ALL SELECT 'product_subcategory' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product_subcategory)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT ProductSubcategoryID FROM product_subcategory)) AS BIGINT) AS distinct_keys FROM product_subcategory
UNION ALL SELECT 'sales_order_detail' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_detail)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT SalesOrderID, SalesOrderDetailID FROM sales_order_detail)) AS BIGINT) AS distinct_keys FROM sales_order_detail
UNION ALL SELECT 'sales_order_header' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_header)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT SalesOrderID FROM sales_order_header)) AS BIGINT) AS distinct_keys FROM sales_order_header
UNION ALL SELECT 'sales_person' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sales_person)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT BusinessEntityID FROM sales_person)) AS BIGINT) AS distinct_keys FROM sales_person
UNION ALL SELECT 'sales_territory' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sales_territory)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT TerritoryID FROM sales_territory)) AS BIGINT) AS distinct_keys FROM sales_territory
UNION ALL SELECT 'state_province' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM state_province)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT StateProvinceID FROM state_province)) AS BIGINT) AS distinct_keys FROM state_province
