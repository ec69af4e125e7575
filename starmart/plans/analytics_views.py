"""The sixteen analytical questions as SQL views over the published star.

A view holds only its text. It reads the gold tables anew whenever it is queried, in any session that
sees the catalog, and so follows every refresh. The texts reduce the fact by key before
they look names up, and orderings over all customers go by ranges of the value, as in
``starmart.operators.ranking``.
"""

from __future__ import annotations

from starmart.operators.ranking import KEY_RANGES, SINGLE_VALUES, VALUE_RANGES


def _percent(part: str, whole: str) -> str:
    """part / whole x 100 rounded to two places; null without a usable whole."""
    return f"ROUND(CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0) * 100, 2)"


def _growth(now: str, before: str) -> str:
    return f"ROUND((CAST({now} AS DOUBLE) - CAST({before} AS DOUBLE)) / NULLIF(CAST({before} AS DOUBLE), 0) * 100, 2)"


def _range(value: str, per_factor: int = VALUE_RANGES) -> str:
    number = f"CAST({value} AS DOUBLE)"
    return f"CAST(SIGNUM({number}) * FLOOR(LN(ABS({number}) + 1) * {per_factor}) AS INT)"


def _tile(position: str, size: str, tiles: int) -> str:
    """The NTILE group of a position from 0 on: the first groups hold one row more than the others."""
    long = f"{size} % {tiles} * ({size} DIV {tiles} + 1)"
    return f"""CAST(IF({position} < {long}, {position} DIV ({size} DIV {tiles} + 1),
        {size} % {tiles} + ({position} - {long}) DIV GREATEST({size} DIV {tiles}, 1)) + 1 AS INT)"""


_REVENUE = "SUM(CAST(f.LineTotal AS DECIMAL(38, 6)))"
_MONTH = "CONCAT(CAST(Year AS STRING), '-', LPAD(CAST(Month AS STRING), 2, '0')) AS YearMonth"
_DATE = "TO_DATE(CAST({} AS STRING), 'yyyyMMdd')"
_LAST_ORDER = "(SELECT CAST(MAX(OrderDate) AS DATE) FROM {gold}.dim_date)"

_MONTHLY = f"""monthly AS (
    SELECT d.Year, d.Month, SUM(f.Revenue) AS Revenue
    FROM (SELECT DateKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY DateKey) f
    JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
    GROUP BY d.Year, d.Month)"""

_PER_CUSTOMER = f"""per_customer AS (
    SELECT f.CustomerKey, c.CustomerName, f.Revenue
    FROM (SELECT CustomerKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY CustomerKey) f
    JOIN {{gold}}.dim_customer c ON f.CustomerKey = c.CustomerKey)"""

_ORDERS = f"""orders AS (
    SELECT CustomerKey, SalesOrderID, MAX(DateKey) AS DateKey, {_REVENUE} AS Revenue
    FROM {{gold}}.fact_sales f LEFT SEMI JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
    GROUP BY CustomerKey, SalesOrderID),
  buyers AS (
    SELECT CustomerKey, COUNT(SalesOrderID) AS Orders, {_DATE.format("MAX(DateKey)")} AS LastDate, SUM(Revenue) AS Revenue
    FROM orders GROUP BY CustomerKey)"""

VIEWS = {
    "monthly_sales_growth": f"""
  WITH {_MONTHLY},
  compared AS (
    SELECT *, LAG(Revenue) OVER (ORDER BY Year, Month) AS Previous
    FROM monthly WHERE Year >= (SELECT MAX(Year) FROM {{gold}}.dim_date) - 2)
  SELECT Year, Month, {_MONTH}, CAST(Revenue AS DOUBLE) AS MonthlySales, CAST(Previous AS DOUBLE) AS PreviousMonthSales,
    {_growth("Revenue", "Previous")} AS MoMGrowthRate
  FROM compared""",
    "category_revenue_share": f"""
  WITH yearly AS (
    SELECT d.Year, p.Category, SUM(f.Revenue) AS Revenue
    FROM (SELECT DateKey, ProductKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY DateKey, ProductKey) f
    JOIN {{gold}}.dim_product p ON f.ProductKey = p.ProductKey
    JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
    GROUP BY d.Year, p.Category)
  SELECT Year, Category, CAST(Revenue AS DOUBLE) AS TotalRevenue,
    {_percent("Revenue", "SUM(Revenue) OVER (PARTITION BY Year)")} AS RevenuePercentage
  FROM yearly""",
    "customer_lifetime_value": f"""
  WITH {_PER_CUSTOMER},
  ranged AS (SELECT *, {_range("Revenue")} AS Part FROM per_customer),
  parts AS (SELECT Part, SUM(Revenue) AS PartRevenue FROM ranged GROUP BY Part),
  above AS (
    SELECT Part, SUM(PartRevenue) OVER (ORDER BY Part DESC) - PartRevenue AS Above, SUM(PartRevenue) OVER () AS Total
    FROM parts),
  summed AS (
    SELECT r.*, a.Total, a.Above + SUM(r.Revenue) OVER (
      PARTITION BY r.Part ORDER BY r.Revenue DESC, r.CustomerKey ROWS UNBOUNDED PRECEDING) AS Running
    FROM ranged r JOIN above a ON r.Part = a.Part)
  SELECT CustomerKey, CustomerName, CAST(Revenue AS DOUBLE) AS LifetimeRevenue, {_percent("Revenue", "Total")} AS RevenuePercentage,
    {_percent("Running", "Total")} AS CumulativeRevenuePercentage
  FROM summed""",
    "top_customers_lifetime_value": f"""
  WITH {_PER_CUSTOMER},
  top AS (SELECT * FROM per_customer ORDER BY Revenue DESC, CustomerKey LIMIT 20),
  summed AS (
    SELECT *, SUM(Revenue) OVER (ORDER BY Revenue DESC, CustomerKey ROWS UNBOUNDED PRECEDING) AS Running,
      (SELECT SUM(Revenue) FROM per_customer) AS Total
    FROM top)
  SELECT CustomerKey, CustomerName, CAST(Revenue AS DOUBLE) AS LifetimeRevenue, {_percent("Revenue", "Total")} AS RevenuePercentage,
    {_percent("Running", "Total")} AS CumulativeRevenuePercentage
  FROM summed ORDER BY LifetimeRevenue DESC, CustomerKey""",
    "inactive_customers": f"""
  WITH last AS (SELECT CustomerKey, MAX(DateKey) AS DateKey FROM {{gold}}.fact_sales GROUP BY CustomerKey)
  SELECT l.CustomerKey, c.CustomerName
  FROM last l JOIN {{gold}}.dim_customer c ON l.CustomerKey = c.CustomerKey
  WHERE l.DateKey IS NULL OR {_DATE.format("l.DateKey")} < ADD_MONTHS({_LAST_ORDER}, -12)""",
    "top_products_by_month": f"""
  WITH monthly AS (
    SELECT d.Year, d.Month, f.ProductKey, SUM(f.Revenue) AS Revenue
    FROM (SELECT DateKey, ProductKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY DateKey, ProductKey) f
    JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
    LEFT SEMI JOIN {{gold}}.dim_product p ON f.ProductKey = p.ProductKey
    GROUP BY d.Year, d.Month, f.ProductKey),
  ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY Year, Month ORDER BY Revenue DESC) AS RevenueRank FROM monthly)
  SELECT r.Year, r.Month, r.ProductKey, p.ProductName, CAST(r.Revenue AS DOUBLE) AS MonthlyRevenue, r.RevenueRank
  FROM ranked r JOIN {{gold}}.dim_product p ON r.ProductKey = p.ProductKey
  WHERE r.RevenueRank <= 10""",
    "product_pairs": """
  WITH baskets AS (SELECT SalesOrderID, ProductKey, COUNT(*) AS Lines FROM {gold}.fact_sales GROUP BY SalesOrderID, ProductKey),
  pairs AS (
    SELECT a.ProductKey AS Key1, b.ProductKey AS Key2, SUM(a.Lines * b.Lines) AS Times
    FROM baskets a JOIN baskets b ON a.SalesOrderID = b.SalesOrderID AND a.ProductKey < b.ProductKey
    GROUP BY a.ProductKey, b.ProductKey)
  SELECT p1.ProductName AS Product1, p2.ProductName AS Product2, SUM(Times) AS TimesPurchasedTogether
  FROM pairs
  JOIN {gold}.dim_product p1 ON Key1 = p1.ProductKey
  JOIN {gold}.dim_product p2 ON Key2 = p2.ProductKey
  GROUP BY p1.ProductName, p2.ProductName""",
    "territory_yoy_growth": f"""
  WITH yearly AS (
    SELECT f.TerritoryKey, d.Year, SUM(f.Revenue) AS Revenue
    FROM (SELECT DateKey, TerritoryKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY DateKey, TerritoryKey) f
    JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
    GROUP BY f.TerritoryKey, d.Year),
  compared AS (SELECT *, LAG(Revenue) OVER (PARTITION BY TerritoryKey ORDER BY Year) AS Previous FROM yearly)
  SELECT c.Year, t.Territory, CAST(c.Revenue AS DOUBLE) AS TotalRevenue, CAST(c.Previous AS DOUBLE) AS PreviousYearRevenue,
    {_growth("c.Revenue", "c.Previous")} AS YoYGrowthRate
  FROM compared c JOIN {{gold}}.dim_territory t ON c.TerritoryKey = t.TerritoryKey""",
    "salespeople_above_average": f"""
  WITH totals AS (
    SELECT f.SalesPersonKey, s.SalesPersonName, f.TerritoryKey, t.Territory, f.Revenue
    FROM (SELECT SalesPersonKey, TerritoryKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY SalesPersonKey, TerritoryKey) f
    JOIN {{gold}}.dim_salesperson s ON f.SalesPersonKey = s.SalesPersonKey
    JOIN {{gold}}.dim_territory t ON f.TerritoryKey = t.TerritoryKey),
  compared AS (
    SELECT *, SUM(Revenue) OVER (PARTITION BY TerritoryKey) AS Total, COUNT(*) OVER (PARTITION BY TerritoryKey) AS People
    FROM totals)
  SELECT SalesPersonName, Territory, CAST(Revenue AS DOUBLE) AS TotalRevenue, CAST(Total AS DOUBLE) / People AS TerritoryAverageRevenue
  FROM compared WHERE Revenue * People > Total""",
    "customer_churn_risk": f"""
  WITH {_ORDERS},
  idle AS (SELECT *, DATEDIFF({_LAST_ORDER}, LastDate) AS Days FROM buyers)
  SELECT i.CustomerKey, c.CustomerName, i.Orders AS PurchaseFrequency, i.LastDate AS LastPurchaseDate, i.Days AS DaysSinceLastPurchase,
    CASE WHEN i.Days > 365 THEN 'High Risk' WHEN i.Days > 180 THEN 'Medium Risk' ELSE 'Low Risk' END AS ChurnRisk
  FROM idle i JOIN {{gold}}.dim_customer c ON i.CustomerKey = c.CustomerKey""",
    # The gaps between a customer's purchases add up to the last date minus the first.
    "purchase_interval_by_segment": f"""
  WITH purchases AS (
    SELECT DISTINCT CustomerKey, {_DATE.format("f.DateKey")} AS OrderDay, LineTotal
    FROM {{gold}}.fact_sales f LEFT SEMI JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey),
  per_customer AS (
    SELECT {_REVENUE} AS Revenue, DATEDIFF(MAX(OrderDay), MIN(OrderDay)) AS Days, COUNT(*) - 1 AS Gaps
    FROM purchases f GROUP BY CustomerKey),
  segments AS (
    SELECT CASE WHEN Revenue >= 10000 THEN 'High Value' WHEN Revenue >= 5000 THEN 'Medium Value' ELSE 'Low Value' END AS Segment,
      SUM(Days) AS Days, SUM(Gaps) AS Gaps
    FROM per_customer GROUP BY 1)
  SELECT Segment AS CustomerSegment, ROUND(CAST(Days AS DOUBLE) / Gaps, 2) AS AvgDaysBetweenPurchases
  FROM segments WHERE Gaps > 0""",
    "low_margin_products": f"""
  WITH sold AS (SELECT ProductKey, {_REVENUE} AS Revenue, SUM(OrderQty) AS Quantity FROM {{gold}}.fact_sales f GROUP BY ProductKey),
  costed AS (
    SELECT p.ProductName, s.Revenue, CAST(s.Quantity AS DECIMAL(20, 0)) * CAST(p.StandardCost AS DECIMAL(17, 6)) AS Cost
    FROM sold s JOIN {{gold}}.dim_product p ON s.ProductKey = p.ProductKey),
  margins AS (SELECT *, {_percent("(Revenue - Cost)", "Revenue")} AS ProfitMargin FROM costed)
  SELECT ProductName, CAST(Revenue AS DOUBLE) AS TotalRevenue, CAST(Cost AS DOUBLE) AS TotalCost,
    CAST(Revenue - Cost AS DOUBLE) AS TotalProfit, ProfitMargin
  FROM margins WHERE Revenue > 100000 AND ProfitMargin < 20""",
    "monthly_sales_anomalies": f"""
  WITH {_MONTHLY},
  framed AS (
    SELECT *, SUM(Revenue) OVER near AS Total, COUNT(*) OVER near AS Months
    FROM monthly WINDOW near AS (ORDER BY Year, Month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
  SELECT Year, Month, {_MONTH}, CAST(Revenue AS DOUBLE) AS MonthlySales, ROUND(CAST(Total AS DOUBLE) / Months, 2) AS MovingAverage,
    CASE SIGN(Revenue * Months - Total) WHEN 1 THEN 'Sales Spike' WHEN -1 THEN 'Sales Drop' ELSE 'Normal' END AS SalesTrend
  FROM framed""",
    "sales_by_weekday_season": f"""
  WITH daily AS (SELECT DateKey, {_REVENUE} AS Revenue FROM {{gold}}.fact_sales f GROUP BY DateKey)
  SELECT d.WeekDay, ELT(d.Month % 12 DIV 3 + 1, 'Winter', 'Spring', 'Summer', 'Autumn') AS Season,
    CAST(SUM(f.Revenue) AS DOUBLE) AS TotalSales
  FROM daily f JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
  GROUP BY 1, 2""",
    "customer_segment_progression": f"""
  WITH yearly AS (
    SELECT d.Year, f.CustomerKey, {_REVENUE} AS Revenue
    FROM {{gold}}.fact_sales f JOIN {{gold}}.dim_date d ON f.DateKey = d.DateKey
    LEFT SEMI JOIN {{gold}}.dim_customer c ON f.CustomerKey = c.CustomerKey
    GROUP BY d.Year, f.CustomerKey),
  ranged AS (SELECT *, {_range("Revenue")} AS Part FROM yearly),
  parts AS (SELECT Year, Part, COUNT(*) AS Customers FROM ranged GROUP BY Year, Part),
  below AS (
    SELECT Year, Part, SUM(Customers) OVER (PARTITION BY Year ORDER BY Part) - Customers AS Below,
      SUM(Customers) OVER (PARTITION BY Year) AS Size
    FROM parts),
  placed AS (
    SELECT r.*, b.Size, b.Below + ROW_NUMBER() OVER (PARTITION BY r.Year, r.Part ORDER BY r.Revenue, r.CustomerKey) - 1 AS Place
    FROM ranged r JOIN below b ON r.Year = b.Year AND r.Part = b.Part),
  tiled AS (SELECT *, {_tile("Place", "Size", 4)} AS Tile FROM placed),
  compared AS (SELECT *, LAG(Tile) OVER (PARTITION BY CustomerKey ORDER BY Year) AS Previous FROM tiled)
  SELECT p.Year, c.CustomerName, p.Previous AS PreviousSegment, p.Tile AS CustomerSegment, CAST(p.Revenue AS DOUBLE) AS TotalRevenue
  FROM compared p JOIN {{gold}}.dim_customer c ON p.CustomerKey = c.CustomerKey
  WHERE p.Tile > p.Previous""",
    "rfm_segmentation": f"""
  WITH {_ORDERS},
  measures AS (
    SELECT b.CustomerKey, c.CustomerName, b.LastDate, INLINE(ARRAY(
      NAMED_STRUCT('Measure', 'R', 'Value', CAST(-DATEDIFF({_LAST_ORDER}, b.LastDate) AS DECIMAL(38, 6))),
      NAMED_STRUCT('Measure', 'F', 'Value', CAST(b.Orders AS DECIMAL(38, 6))),
      NAMED_STRUCT('Measure', 'M', 'Value', CAST(b.Revenue AS DECIMAL(38, 6)))))
    FROM buyers b JOIN {{gold}}.dim_customer c ON b.CustomerKey = c.CustomerKey),
  ranged AS (
    SELECT *, {_range("Value")} AS Part,
      IF(Measure <> 'M' AND ABS(Value) < {SINGLE_VALUES}, {_range("CustomerKey", KEY_RANGES)}, 0) AS KeyPart
    FROM measures),
  parts AS (SELECT Measure, Part, KeyPart, COUNT(*) AS Customers FROM ranged GROUP BY Measure, Part, KeyPart),
  below AS (
    SELECT Measure, Part, KeyPart, SUM(Customers) OVER (PARTITION BY Measure ORDER BY Part, KeyPart) - Customers AS Below,
      SUM(Customers) OVER (PARTITION BY Measure) AS Size
    FROM parts),
  placed AS (
    SELECT r.*, b.Size, b.Below + ROW_NUMBER() OVER (
      PARTITION BY r.Measure, r.Part, r.KeyPart ORDER BY r.Value, r.CustomerKey) - 1 AS Place
    FROM ranged r JOIN below b ON r.Measure = b.Measure AND r.Part = b.Part AND r.KeyPart = b.KeyPart),
  tiled AS (SELECT *, {_tile("Place", "Size", 5)} AS Score FROM placed),
  scored AS (
    SELECT CustomerKey, MAX(CustomerName) AS CustomerName, DATEDIFF(CURRENT_DATE, MAX(LastDate)) AS Recency,
      CAST(MAX(Value) FILTER (WHERE Measure = 'F') AS BIGINT) AS Frequency,
      CAST(MAX(Value) FILTER (WHERE Measure = 'M') AS DOUBLE) AS Monetary,
      MAX(Score) FILTER (WHERE Measure = 'R') AS R, MAX(Score) FILTER (WHERE Measure = 'F') AS F,
      MAX(Score) FILTER (WHERE Measure = 'M') AS M
    FROM tiled GROUP BY CustomerKey)
  SELECT CustomerKey, CustomerName, Recency, Frequency, Monetary, R AS RecencyScore, F AS FrequencyScore, M AS MonetaryScore,
    CONCAT(R, F, M) AS RFMScore,
    CASE WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'Champions' WHEN M >= 4 AND F >= 3 THEN 'Loyal Customers'
      WHEN R >= 4 AND F <= 2 THEN 'New Customers' WHEN R <= 2 AND F >= 3 THEN 'At Risk'
      WHEN R <= 2 AND F <= 2 AND M <= 2 THEN 'Lost Customers' ELSE 'Potential Customers' END AS CustomerSegment
  FROM scored""",
}


def statement(name: str, gold: str) -> str:
    """The statement that creates or replaces a view in the namespace ``gold`` (quoted as SQL needs it)."""
    return f"CREATE OR REPLACE VIEW {gold}.{name} AS{VIEWS[name].format(gold=gold)}"
