-- The ten tracks with most units sold.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
n AS (SELECT TrackId, min(Name) AS Name FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId)
SELECT k.TrackId, n.Name, CAST(sum(k.Quantity) AS BIGINT) AS units, count(*) AS lines
FROM k LEFT JOIN n ON k.TrackId = n.TrackId
WHERE k.TrackId IS NOT NULL
GROUP BY k.TrackId, n.Name
ORDER BY units DESC NULLS LAST, TrackId ASC
LIMIT 10
