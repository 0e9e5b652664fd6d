-- Revenue, invoices and lines per calendar year of the invoice.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId)
SELECT CAST(year(InvoiceDate) AS INTEGER) AS year, CAST(sum(line_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT InvoiceId) AS invoices, count(*) AS lines
FROM k GROUP BY 1 ORDER BY year ASC NULLS LAST
