-- Gaps in days between consecutive purchase days per customer.
WITH d AS (SELECT DISTINCT CustomerId, InvoiceDate FROM invoice
           WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL),
g AS (SELECT CustomerId, InvoiceDate - lag(InvoiceDate) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate)
             AS gap FROM d)
SELECT CustomerId, count(*) AS purchase_days, avg(gap) AS mean_gap, CAST(max(gap) AS INTEGER) AS max_gap
FROM g GROUP BY CustomerId HAVING count(*) >= 2
