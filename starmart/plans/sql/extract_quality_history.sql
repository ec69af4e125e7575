-- Continues after the expression "cells": one row per table, column, extract month and raw value as text.
, monthly AS (
    SELECT table_name, column_name, extract_month, count(*) AS n,
           count(*) FILTER (WHERE v IS NULL OR trim(v, ' ') IN ('', 'NULL', 'null', 'None')) AS missing
    FROM cells WHERE extract_month IS NOT NULL GROUP BY 1, 2, 3
), compared AS (
    SELECT *, sum(n) OVER earlier AS n0, sum(missing) OVER earlier AS missing0
    FROM monthly
    WINDOW earlier AS (PARTITION BY table_name, column_name ORDER BY extract_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT table_name, column_name, extract_month, n AS row_count, missing AS missing_count,
       missing0 / n0 AS earlier_share,
       coalesce(10 * (missing * n0 - missing0 * n) > n * n0, false) AS alert
FROM compared
