WITH lines AS (SELECT DISTINCT * FROM invoiceline),
headers AS (SELECT DISTINCT * FROM invoice),
genres AS (SELECT TrackId, min(GenreId) AS GenreId FROM track GROUP BY TrackId),
sold AS (
    SELECT year(h.InvoiceDate) AS year, upper(trim(h.BillingCountry, E' \t\n\r')) AS country, g.GenreId,
           l.InvoiceId, l.Quantity, l.UnitPrice * l.Quantity AS amount
    FROM lines l JOIN headers h USING (InvoiceId) LEFT JOIN genres g ON g.TrackId = l.TrackId)
SELECT grouping(year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(GenreId) = 0 AS by_genre,
       year, country, GenreId, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(Quantity), 0)::BIGINT AS units, count(DISTINCT InvoiceId) AS invoices
FROM sold GROUP BY CUBE (year, country, GenreId)
