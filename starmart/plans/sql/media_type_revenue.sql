-- Revenue and units per media type id of the sold tracks.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
tm AS (SELECT TrackId, min(MediaTypeId) AS MediaTypeId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
m AS (SELECT MediaTypeId, min(Name) AS MediaType FROM mediatype WHERE MediaTypeId IS NOT NULL GROUP BY MediaTypeId)
SELECT tm.MediaTypeId, m.MediaType, CAST(sum(k.line_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(k.Quantity) AS BIGINT) AS units
FROM k LEFT JOIN tm ON k.TrackId = tm.TrackId LEFT JOIN m ON tm.MediaTypeId = m.MediaTypeId
GROUP BY tm.MediaTypeId, m.MediaType
