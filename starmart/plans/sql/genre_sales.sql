-- Revenue, units and distinct tracks per genre id; failed lookups form the NULL group.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
tg AS (SELECT TrackId, min(GenreId) AS GenreId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
g AS (SELECT GenreId, min(Name) AS Genre FROM genre WHERE GenreId IS NOT NULL GROUP BY GenreId),
tgn AS (SELECT tg.TrackId, g.GenreId, g.Genre FROM tg JOIN g ON tg.GenreId = g.GenreId)
SELECT tgn.GenreId, tgn.Genre, CAST(sum(k.line_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(k.Quantity) AS BIGINT) AS units, count(DISTINCT k.TrackId) AS tracks_sold
FROM k LEFT JOIN tgn ON k.TrackId = tgn.TrackId
GROUP BY tgn.GenreId, tgn.Genre
