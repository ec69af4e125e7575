-- The star schema in DuckDB SQL, as common table expressions over the c_<entity>
-- expressions of conformed_tables.sql.
dim_customer AS (
    SELECT c.CustomerID AS CustomerKey, c.AccountNumber,
           trim(concat_ws(' ', p.FirstName, p.MiddleName, p.LastName), ' ') AS CustomerName,
           c.TerritoryID
    FROM c_customer_account c LEFT JOIN c_person p ON c.PersonID = p.BusinessEntityID
),
dim_product AS (
    SELECT p.ProductID AS ProductKey, p.Name AS ProductName, p.ProductNumber, p.Color, p.Size,
           p.StandardCost, p.ListPrice, s.Name AS Subcategory, k.Name AS Category
    FROM c_product p
    LEFT JOIN c_product_subcategory s ON p.ProductSubcategoryID = s.ProductSubcategoryID
    LEFT JOIN c_product_category k ON s.ProductCategoryID = k.ProductCategoryID
),
dim_territory AS (
    SELECT TerritoryID AS TerritoryKey, Name AS Territory, CountryRegionCode, "Group"
    FROM c_sales_territory
),
dim_salesperson AS (
    SELECT s.BusinessEntityID AS SalesPersonKey,
           trim(concat_ws(' ', p.FirstName, p.MiddleName, p.LastName), ' ') AS SalesPersonName,
           s.TerritoryID, s.SalesQuota, s.Bonus, s.CommissionPct, s.SalesYTD, s.SalesLastYear
    FROM c_sales_person s LEFT JOIN c_person p ON s.BusinessEntityID = p.BusinessEntityID
),
dim_date AS (
    SELECT DateKey, OrderDate,
           CAST(year(OrderDate) AS INTEGER) AS "Year",
           CAST(quarter(OrderDate) AS INTEGER) AS Quarter,
           CAST(month(OrderDate) AS INTEGER) AS "Month",
           monthname(OrderDate) AS MonthName,
           CAST(weekofyear(OrderDate) AS INTEGER) AS Week,
           CAST(day(OrderDate) AS INTEGER) AS "Day",
           dayname(OrderDate) AS WeekDay
    FROM (
        SELECT CAST(strftime(OrderDate, '%Y%m%d') AS INTEGER) AS DateKey, min(OrderDate) AS OrderDate
        FROM c_sales_order_header WHERE OrderDate IS NOT NULL GROUP BY 1
    )
),
fact_sales AS (
    SELECT d.SalesOrderID, d.SalesOrderDetailID,
           CAST(strftime(h.OrderDate, '%Y%m%d') AS INTEGER) AS DateKey,
           h.CustomerID AS CustomerKey, h.SalesPersonID AS SalesPersonKey, h.TerritoryID AS TerritoryKey,
           d.ProductID AS ProductKey, d.OrderQty, d.UnitPrice, d.UnitPriceDiscount, d.LineTotal,
           h.SubTotal, h.TaxAmt, h.Freight, h.TotalDue
    FROM c_sales_order_detail d JOIN c_sales_order_header h ON d.SalesOrderID = h.SalesOrderID
)
