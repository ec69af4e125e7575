-- Revenue, orders and customers per place that orders are shipped to.
SELECT s.CountryRegionCode, k.Name AS Country, a.StateProvinceID, s.Name AS StateProvince, a.City,
       CAST(SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS DOUBLE) AS Revenue,
       count(DISTINCT f.SalesOrderID) AS Orders, count(DISTINCT f.CustomerKey) AS Customers
FROM fact_sales f
JOIN c_sales_order_header h ON f.SalesOrderID = h.SalesOrderID
LEFT JOIN c_address a ON h.ShipToAddressID = a.AddressID
LEFT JOIN c_state_province s ON a.StateProvinceID = s.StateProvinceID
LEFT JOIN c_country_region k ON s.CountryRegionCode = k.CountryRegionCode
GROUP BY ALL
