-- Share of each first-purchase cohort buying in each later month.
WITH months AS (
    SELECT DISTINCT f.CustomerKey, d."Year" * 12 + d."Month" - 1 AS m
    FROM fact_sales f JOIN dim_date d ON f.DateKey = d.DateKey
    WHERE f.CustomerKey IS NOT NULL
), cohorts AS (
    SELECT CustomerKey, min(m) AS cohort FROM months GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1
), active AS (
    SELECT c.cohort, m.m - c.cohort AS k, count(*) AS a
    FROM months m JOIN cohorts c ON m.CustomerKey = c.CustomerKey
    GROUP BY 1, 2
)
SELECT CAST(a.cohort // 12 AS VARCHAR) || '-' || lpad(CAST(a.cohort % 12 + 1 AS VARCHAR), 2, '0') AS CohortMonth,
       CAST(a.k AS INTEGER) AS MonthsSinceFirst, CAST(s.n AS BIGINT) AS CohortCustomers,
       CAST(a.a AS BIGINT) AS ActiveCustomers,
       CAST(ROUND(CAST(CAST(a.a AS DOUBLE) / CAST(s.n AS DOUBLE) * 100 AS DECIMAL(38,12)), 2) AS DOUBLE) AS RetentionPct
FROM active a JOIN sizes s ON a.cohort = s.cohort
