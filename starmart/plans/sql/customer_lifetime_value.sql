-- Per customer id on invoices: known flag, invoices, summed totals, first and last date.
WITH i AS (SELECT DISTINCT * FROM invoice WHERE CustomerId IS NOT NULL),
b AS (SELECT DISTINCT CustomerId FROM buyer WHERE CustomerId IS NOT NULL)
SELECT i.CustomerId, bool_or(b.CustomerId IS NOT NULL) AS known, count(DISTINCT i.InvoiceId) AS invoices,
       CAST(sum(i.Total) AS DECIMAL(20,2)) AS total_sum, min(i.InvoiceDate) AS first_date,
       max(i.InvoiceDate) AS last_date
FROM i LEFT JOIN b ON i.CustomerId = b.CustomerId GROUP BY i.CustomerId
