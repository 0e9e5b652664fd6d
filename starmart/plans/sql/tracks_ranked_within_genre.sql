-- The three best-selling tracks of every genre by revenue.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
tg AS (SELECT TrackId, min(GenreId) AS GenreId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
rev AS (SELECT k.TrackId, tg.GenreId, CAST(coalesce(sum(k.line_amount), 0) AS DECIMAL(20,2)) AS revenue
        FROM k JOIN tg ON k.TrackId = tg.TrackId WHERE tg.GenreId IS NOT NULL
        GROUP BY k.TrackId, tg.GenreId),
ranked AS (SELECT GenreId, CAST(row_number() OVER (PARTITION BY GenreId ORDER BY revenue DESC, TrackId ASC)
                                 AS INTEGER) AS rank, TrackId, revenue FROM rev)
SELECT * FROM ranked WHERE rank <= 3
