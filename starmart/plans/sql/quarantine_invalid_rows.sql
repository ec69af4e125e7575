-- One row per failing (table, row, check) of the order row checks.
SELECT 'sales_order_header' AS table_name, SalesOrderID, CAST(NULL AS BIGINT) AS SalesOrderDetailID,
       'date_order:sales_order_header.ShipDate' AS "check" FROM c_sales_order_header WHERE ShipDate < OrderDate
UNION ALL SELECT 'sales_order_header', SalesOrderID, NULL, 'date_order:sales_order_header.DueDate'
    FROM c_sales_order_header WHERE DueDate < OrderDate
UNION ALL SELECT 'sales_order_header', SalesOrderID, NULL, 'orphan:sales_order_header.CustomerID'
    FROM c_sales_order_header h WHERE CustomerID IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM c_customer_account c WHERE c.CustomerID = h.CustomerID)
UNION ALL SELECT 'sales_order_header', SalesOrderID, NULL, 'orphan:sales_order_header.TerritoryID'
    FROM c_sales_order_header h WHERE TerritoryID IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM c_sales_territory t WHERE t.TerritoryID = h.TerritoryID)
UNION ALL SELECT 'sales_order_detail', SalesOrderID, SalesOrderDetailID, 'positive:sales_order_detail.OrderQty'
    FROM c_sales_order_detail WHERE OrderQty IS NULL OR OrderQty <= 0
UNION ALL SELECT 'sales_order_detail', SalesOrderID, SalesOrderDetailID, 'non_negative:sales_order_detail.UnitPrice'
    FROM c_sales_order_detail WHERE UnitPrice < 0
UNION ALL SELECT 'sales_order_detail', SalesOrderID, SalesOrderDetailID, 'non_negative:sales_order_detail.LineTotal'
    FROM c_sales_order_detail WHERE LineTotal < 0
UNION ALL SELECT 'sales_order_detail', SalesOrderID, SalesOrderDetailID, 'orphan:sales_order_detail.ProductID'
    FROM c_sales_order_detail d WHERE ProductID IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM c_product p WHERE p.ProductID = d.ProductID)
