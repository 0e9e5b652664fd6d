-- Units per (normalised billing country, genre id) and the genre's share of the country.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
tg AS (SELECT TrackId, min(GenreId) AS GenreId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
c AS (SELECT upper(regexp_replace(k.BillingCountry, '^\s+|\s+$', '', 'g')) AS country, tg.GenreId,
             CAST(sum(k.Quantity) AS BIGINT) AS units, count(*) AS lines
      FROM k LEFT JOIN tg ON k.TrackId = tg.TrackId GROUP BY 1, 2)
SELECT country, GenreId, units,
       CASE WHEN sum(units) OVER (PARTITION BY country) <> 0
            THEN units / sum(units) OVER (PARTITION BY country) END AS share
FROM c WHERE units > 0 OR lines > 0
