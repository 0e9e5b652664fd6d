-- Exact distinct buyers per track (the estimate must lie close to it).
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId)
SELECT TrackId, CAST(count(DISTINCT CustomerId) AS DOUBLE) AS buyers_est, count(*) AS lines
FROM k WHERE TrackId IS NOT NULL AND CustomerId IS NOT NULL GROUP BY TrackId
