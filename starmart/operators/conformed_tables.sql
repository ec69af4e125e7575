-- Conformed (silver) entities in DuckDB SQL, as common table expressions named
-- c_<entity>, over the raw extracts registered as views under their own names.
-- Rule T: nullif chain after trimming spaces; Ti: T, then per space-separated word
-- an upper-case first character and lower-case rest; U: T, then upper case.
-- Latest-row rule: ModifiedDate, rowguid, then every other column in table
-- order, each descending with nulls last; the first row of each key survives.
c_address AS (
    SELECT * FROM (
        SELECT AddressID,
               nullif(nullif(nullif(nullif(trim(AddressLine1, ' '), ''), 'NULL'), 'null'), 'None') AS AddressLine1,
               nullif(nullif(nullif(nullif(trim(AddressLine2, ' '), ''), 'NULL'), 'null'), 'None') AS AddressLine2,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(City, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS City,
               StateProvinceID,
               nullif(nullif(nullif(nullif(trim(PostalCode, ' '), ''), 'NULL'), 'null'), 'None') AS PostalCode,
               SpatialLocation, rowguid, ModifiedDate
        FROM address
    )
    QUALIFY row_number() OVER (PARTITION BY AddressID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, City DESC NULLS LAST,
        StateProvinceID DESC NULLS LAST, PostalCode DESC NULLS LAST, SpatialLocation DESC NULLS LAST) = 1
),
c_country_region AS (
    SELECT * FROM (
        SELECT upper(nullif(nullif(nullif(nullif(trim(CountryRegionCode, ' '), ''), 'NULL'), 'null'), 'None')) AS CountryRegionCode,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Name,
               ModifiedDate
        FROM country_region
    )
    QUALIFY row_number() OVER (PARTITION BY CountryRegionCode ORDER BY ModifiedDate DESC NULLS LAST,
        Name DESC NULLS LAST) = 1
),
c_customer_account AS (
    SELECT * FROM (
        SELECT CustomerID, PersonID, StoreID, TerritoryID,
               nullif(nullif(nullif(nullif(trim(AccountNumber, ' '), ''), 'NULL'), 'null'), 'None') AS AccountNumber,
               rowguid, ModifiedDate
        FROM customer_account
    )
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, PersonID DESC NULLS LAST, StoreID DESC NULLS LAST, TerritoryID DESC NULLS LAST,
        AccountNumber DESC NULLS LAST) = 1
),
c_person AS (
    SELECT * FROM (
        SELECT BusinessEntityID,
               upper(nullif(nullif(nullif(nullif(trim(PersonType, ' '), ''), 'NULL'), 'null'), 'None')) AS PersonType,
               NameStyle,
               nullif(nullif(nullif(nullif(trim(Title, ' '), ''), 'NULL'), 'null'), 'None') AS Title,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(FirstName, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS FirstName,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(MiddleName, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS MiddleName,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(LastName, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS LastName,
               nullif(nullif(nullif(nullif(trim(Suffix, ' '), ''), 'NULL'), 'null'), 'None') AS Suffix,
               EmailPromotion, AdditionalContactInfo, Demographics, rowguid, ModifiedDate
        FROM person
    )
    QUALIFY row_number() OVER (PARTITION BY BusinessEntityID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, PersonType DESC NULLS LAST, NameStyle DESC NULLS LAST, Title DESC NULLS LAST,
        FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST, LastName DESC NULLS LAST, Suffix DESC NULLS LAST,
        EmailPromotion DESC NULLS LAST, AdditionalContactInfo DESC NULLS LAST, Demographics DESC NULLS LAST) = 1
),
c_product AS (
    SELECT * FROM (
        SELECT ProductID,
               nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None') AS Name,
               nullif(nullif(nullif(nullif(trim(ProductNumber, ' '), ''), 'NULL'), 'null'), 'None') AS ProductNumber,
               MakeFlag, FinishedGoodsFlag,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(Color, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Color,
               SafetyStockLevel, ReorderPoint, StandardCost, ListPrice,
               nullif(nullif(nullif(nullif(trim(Size, ' '), ''), 'NULL'), 'null'), 'None') AS Size,
               SizeUnitMeasureCode, WeightUnitMeasureCode,
               CAST(nullif(nullif(nullif(nullif(trim(Weight, ' '), ''), 'NULL'), 'null'), 'None') AS DOUBLE) AS Weight,
               DaysToManufacture, ProductLine, Class, Style, ProductSubcategoryID, ProductModelID,
               SellStartDate, SellEndDate, DiscontinuedDate, rowguid, ModifiedDate
        FROM product
    )
    QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, Name DESC NULLS LAST, ProductNumber DESC NULLS LAST, MakeFlag DESC NULLS LAST,
        FinishedGoodsFlag DESC NULLS LAST, Color DESC NULLS LAST, SafetyStockLevel DESC NULLS LAST,
        ReorderPoint DESC NULLS LAST, StandardCost DESC NULLS LAST, ListPrice DESC NULLS LAST, Size DESC NULLS LAST,
        SizeUnitMeasureCode DESC NULLS LAST, WeightUnitMeasureCode DESC NULLS LAST, Weight DESC NULLS LAST,
        DaysToManufacture DESC NULLS LAST, ProductLine DESC NULLS LAST, Class DESC NULLS LAST, Style DESC NULLS LAST,
        ProductSubcategoryID DESC NULLS LAST, ProductModelID DESC NULLS LAST, SellStartDate DESC NULLS LAST,
        SellEndDate DESC NULLS LAST, DiscontinuedDate DESC NULLS LAST) = 1
),
c_product_category AS (
    SELECT * FROM (
        SELECT ProductCategoryID,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Name,
               rowguid, ModifiedDate
        FROM product_category
    )
    QUALIFY row_number() OVER (PARTITION BY ProductCategoryID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, Name DESC NULLS LAST) = 1
),
c_product_subcategory AS (
    SELECT * FROM (
        SELECT ProductSubcategoryID, ProductCategoryID,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Name,
               rowguid, ModifiedDate
        FROM product_subcategory
    )
    QUALIFY row_number() OVER (PARTITION BY ProductSubcategoryID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, ProductCategoryID DESC NULLS LAST, Name DESC NULLS LAST) = 1
),
c_sales_order_detail AS (
    SELECT * FROM sales_order_detail
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, CarrierTrackingNumber DESC NULLS LAST, OrderQty DESC NULLS LAST,
        ProductID DESC NULLS LAST, SpecialOfferID DESC NULLS LAST, UnitPrice DESC NULLS LAST,
        UnitPriceDiscount DESC NULLS LAST, LineTotal DESC NULLS LAST) = 1
),
c_sales_order_header AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, RevisionNumber DESC NULLS LAST, OrderDate DESC NULLS LAST, DueDate DESC NULLS LAST,
        ShipDate DESC NULLS LAST, Status DESC NULLS LAST, OnlineOrderFlag DESC NULLS LAST,
        SalesOrderNumber DESC NULLS LAST, PurchaseOrderNumber DESC NULLS LAST, AccountNumber DESC NULLS LAST,
        CustomerID DESC NULLS LAST, SalesPersonID DESC NULLS LAST, TerritoryID DESC NULLS LAST,
        BillToAddressID DESC NULLS LAST, ShipToAddressID DESC NULLS LAST, ShipMethodID DESC NULLS LAST,
        CreditCardID DESC NULLS LAST, CreditCardApprovalCode DESC NULLS LAST, CurrencyRateID DESC NULLS LAST,
        SubTotal DESC NULLS LAST, TaxAmt DESC NULLS LAST, Freight DESC NULLS LAST, TotalDue DESC NULLS LAST,
        Comment DESC NULLS LAST) = 1
),
c_sales_person AS (
    SELECT * FROM sales_person
    QUALIFY row_number() OVER (PARTITION BY BusinessEntityID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, TerritoryID DESC NULLS LAST, SalesQuota DESC NULLS LAST, Bonus DESC NULLS LAST,
        CommissionPct DESC NULLS LAST, SalesYTD DESC NULLS LAST, SalesLastYear DESC NULLS LAST) = 1
),
c_sales_territory AS (
    SELECT * FROM (
        SELECT TerritoryID,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Name,
               upper(nullif(nullif(nullif(nullif(trim(CountryRegionCode, ' '), ''), 'NULL'), 'null'), 'None')) AS CountryRegionCode,
               nullif(nullif(nullif(nullif(trim("Group", ' '), ''), 'NULL'), 'null'), 'None') AS "Group",
               SalesYTD, SalesLastYear, CostYTD, CostLastYear, rowguid, ModifiedDate
        FROM sales_territory
    )
    QUALIFY row_number() OVER (PARTITION BY TerritoryID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, Name DESC NULLS LAST, CountryRegionCode DESC NULLS LAST, "Group" DESC NULLS LAST,
        SalesYTD DESC NULLS LAST, SalesLastYear DESC NULLS LAST, CostYTD DESC NULLS LAST,
        CostLastYear DESC NULLS LAST) = 1
),
c_state_province AS (
    SELECT * FROM (
        SELECT StateProvinceID,
               upper(nullif(nullif(nullif(nullif(trim(StateProvinceCode, ' '), ''), 'NULL'), 'null'), 'None')) AS StateProvinceCode,
               upper(nullif(nullif(nullif(nullif(trim(CountryRegionCode, ' '), ''), 'NULL'), 'null'), 'None')) AS CountryRegionCode,
               IsOnlyStateProvinceFlag,
               array_to_string(list_transform(string_split(
                   nullif(nullif(nullif(nullif(trim(Name, ' '), ''), 'NULL'), 'null'), 'None'), ' '),
                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Name,
               TerritoryID, rowguid, ModifiedDate
        FROM state_province
    )
    QUALIFY row_number() OVER (PARTITION BY StateProvinceID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, StateProvinceCode DESC NULLS LAST, CountryRegionCode DESC NULLS LAST,
        IsOnlyStateProvinceFlag DESC NULLS LAST, Name DESC NULLS LAST, TerritoryID DESC NULLS LAST) = 1
)
