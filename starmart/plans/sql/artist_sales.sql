-- Revenue, units and lines per artist of the sold tracks (smallest match on repeated ids).
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
t AS (SELECT TrackId, min(AlbumId) AS AlbumId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
al AS (SELECT AlbumId, min(ArtistId) AS ArtistId FROM album WHERE AlbumId IS NOT NULL GROUP BY AlbumId),
a AS (SELECT ArtistId, min(Name) AS Artist FROM artist WHERE ArtistId IS NOT NULL GROUP BY ArtistId),
ta AS (SELECT t.TrackId, a.ArtistId, a.Artist FROM t JOIN al ON t.AlbumId = al.AlbumId
       JOIN a ON al.ArtistId = a.ArtistId)
SELECT ta.ArtistId, ta.Artist, CAST(sum(k.line_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(k.Quantity) AS BIGINT) AS units, count(*) AS lines
FROM k LEFT JOIN ta ON k.TrackId = ta.TrackId
GROUP BY ta.ArtistId, ta.Artist
ORDER BY revenue DESC NULLS LAST, ArtistId ASC NULLS LAST
