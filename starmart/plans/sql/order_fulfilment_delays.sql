-- Days from order to shipment and late shipments per order month and territory.
WITH shipments AS (
    SELECT * FROM order_shipment
    QUALIFY row_number() OVER (PARTITION BY ShipmentID ORDER BY ModifiedDate DESC NULLS LAST,
        rowguid DESC NULLS LAST, SalesOrderID DESC NULLS LAST, ShipDate DESC NULLS LAST) = 1
), counted AS (
    SELECT h.TerritoryID, CAST(h.OrderDate AS DATE) AS ordered, CAST(h.DueDate AS DATE) AS due,
           CAST(s.ShipDate AS DATE) AS shipped
    FROM shipments s JOIN c_sales_order_header h ON s.SalesOrderID = h.SalesOrderID
    WHERE CAST(s.ShipDate AS DATE) >= CAST(h.OrderDate AS DATE)
)
SELECT CAST(year(ordered) AS INTEGER) AS "Year", CAST(month(ordered) AS INTEGER) AS "Month",
       t.TerritoryKey, t.Territory, count(*) AS Shipments,
       CAST(ROUND(CAST(sum(shipped - ordered) / count(*) AS DECIMAL(38,12)), 2) AS DOUBLE) AS AvgDaysToShip,
       count(*) FILTER (WHERE shipped > due) AS LateShipments
FROM counted c JOIN dim_territory t ON c.TerritoryID = t.TerritoryKey
GROUP BY 1, 2, 3, 4
