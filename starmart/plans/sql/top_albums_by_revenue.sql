-- The ten albums with the highest revenue from sold lines.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
ta AS (SELECT TrackId, min(AlbumId) AS AlbumId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
ti AS (SELECT AlbumId, min(Title) AS Title FROM album WHERE AlbumId IS NOT NULL GROUP BY AlbumId)
SELECT ta.AlbumId, ti.Title, CAST(sum(k.line_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(k.Quantity) AS BIGINT) AS units
FROM k JOIN ta ON k.TrackId = ta.TrackId LEFT JOIN ti ON ta.AlbumId = ti.AlbumId
WHERE ta.AlbumId IS NOT NULL
GROUP BY ta.AlbumId, ti.Title
ORDER BY revenue DESC NULLS LAST, AlbumId ASC
LIMIT 10
