-- Lines, revenue and discount given per year, category, discount band and special offer.
SELECT d."Year", p.Category,
       CASE WHEN coalesce(f.UnitPriceDiscount, 0) <= 0 THEN 'No Discount'
            WHEN f.UnitPriceDiscount <= 0.05::DOUBLE THEN 'Up to 5%'
            WHEN f.UnitPriceDiscount <= 0.10::DOUBLE THEN 'Up to 10%' ELSE 'Over 10%' END AS DiscountBand,
       c.SpecialOfferID, count(*) AS OrderLines,
       CAST(SUM(CAST(f.LineTotal AS DECIMAL(38,6))) AS DOUBLE) AS Revenue,
       CAST(SUM(CAST(f.UnitPrice * f.UnitPriceDiscount * f.OrderQty AS DECIMAL(38,12))) AS DOUBLE) AS DiscountAmount
FROM fact_sales f
JOIN c_sales_order_detail c ON f.SalesOrderID = c.SalesOrderID AND f.SalesOrderDetailID = c.SalesOrderDetailID
JOIN dim_product p ON f.ProductKey = p.ProductKey
JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY ALL
