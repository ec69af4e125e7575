-- The nineteen silver checks with their offender counts.
SELECT "check", CAST(n AS BIGINT) AS invalid_count, n = 0 AS passed FROM (
    SELECT 'not_null:address.AddressID' AS "check", count(*) FILTER (WHERE AddressID IS NULL) AS n FROM c_address
    UNION ALL SELECT 'not_null:country_region.CountryRegionCode', count(*) FILTER (WHERE CountryRegionCode IS NULL) FROM c_country_region
    UNION ALL SELECT 'not_null:customer_account.CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM c_customer_account
    UNION ALL SELECT 'not_null:person.BusinessEntityID', count(*) FILTER (WHERE BusinessEntityID IS NULL) FROM c_person
    UNION ALL SELECT 'not_null:product.ProductID', count(*) FILTER (WHERE ProductID IS NULL) FROM c_product
    UNION ALL SELECT 'not_null:product_category.ProductCategoryID', count(*) FILTER (WHERE ProductCategoryID IS NULL) FROM c_product_category
    UNION ALL SELECT 'not_null:product_subcategory.ProductSubcategoryID', count(*) FILTER (WHERE ProductSubcategoryID IS NULL) FROM c_product_subcategory
    UNION ALL SELECT 'not_null:sales_order_header.SalesOrderID', count(*) FILTER (WHERE SalesOrderID IS NULL) FROM c_sales_order_header
    UNION ALL SELECT 'not_null:sales_order_detail.SalesOrderDetailID', count(*) FILTER (WHERE SalesOrderDetailID IS NULL) FROM c_sales_order_detail
    UNION ALL SELECT 'positive:sales_order_detail.OrderQty', count(*) FILTER (WHERE OrderQty IS NULL OR OrderQty <= 0) FROM c_sales_order_detail
    UNION ALL SELECT 'non_negative:sales_order_detail.UnitPrice', count(*) FILTER (WHERE UnitPrice < 0) FROM c_sales_order_detail
    UNION ALL SELECT 'non_negative:sales_order_detail.LineTotal', count(*) FILTER (WHERE LineTotal < 0) FROM c_sales_order_detail
    UNION ALL SELECT 'date_order:sales_order_header.ShipDate', count(*) FILTER (WHERE ShipDate < OrderDate) FROM c_sales_order_header
    UNION ALL SELECT 'date_order:sales_order_header.DueDate', count(*) FILTER (WHERE DueDate < OrderDate) FROM c_sales_order_header
    UNION ALL SELECT 'orphan:sales_order_detail.ProductID', count(*) FROM c_sales_order_detail c
        WHERE c.ProductID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c_product p WHERE p.ProductID = c.ProductID)
    UNION ALL SELECT 'orphan:sales_order_header.CustomerID', count(*) FROM c_sales_order_header c
        WHERE c.CustomerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c_customer_account p WHERE p.CustomerID = c.CustomerID)
    UNION ALL SELECT 'orphan:sales_order_header.TerritoryID', count(*) FROM c_sales_order_header c
        WHERE c.TerritoryID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c_sales_territory p WHERE p.TerritoryID = c.TerritoryID)
    UNION ALL SELECT 'orphan:product.ProductSubcategoryID', count(*) FROM c_product c
        WHERE c.ProductSubcategoryID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM c_product_subcategory p WHERE p.ProductSubcategoryID = c.ProductSubcategoryID)
    UNION ALL SELECT 'orphan:product_subcategory.ProductCategoryID', count(*) FROM c_product_subcategory c
        WHERE c.ProductCategoryID IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM c_product_category p WHERE p.ProductCategoryID = c.ProductCategoryID)
)
