-- Dated versions of customer accounts: one per (CustomerID, ModifiedDate), the last one current.
WITH cleaned AS (
    SELECT CustomerID, PersonID, StoreID, TerritoryID,
           nullif(nullif(nullif(nullif(trim(AccountNumber, ' '), ''), 'NULL'), 'null'), 'None') AS AccountNumber,
           rowguid, ModifiedDate
    FROM customer_account
), versions AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY CustomerID, ModifiedDate ORDER BY rowguid DESC NULLS LAST,
        PersonID DESC NULLS LAST, StoreID DESC NULLS LAST, TerritoryID DESC NULLS LAST,
        AccountNumber DESC NULLS LAST) = 1
), numbered AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate ASC NULLS FIRST) AS INTEGER) AS version,
           lead(ModifiedDate) OVER (PARTITION BY CustomerID ORDER BY ModifiedDate ASC NULLS FIRST) AS valid_to,
           count(*) OVER (PARTITION BY CustomerID) AS n
    FROM versions
)
SELECT CustomerID, version, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate AS valid_from, valid_to,
       version = n AS is_current
FROM numbered
