-- Revenue per composer named in a track's composer list.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
tc AS (SELECT TrackId, min(Composer) AS Composer FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
parts AS (SELECT DISTINCT TrackId, regexp_replace(p, '^\s+|\s+$', '', 'g') AS composer
          FROM tc, unnest(regexp_split_to_array(Composer, ',| & | / ')) AS u(p)),
named AS (SELECT * FROM parts WHERE composer <> '' AND composer <> 'NULL'),
rev AS (SELECT TrackId, sum(line_amount) AS revenue FROM k WHERE TrackId IS NOT NULL GROUP BY TrackId)
SELECT named.composer, CAST(sum(rev.revenue) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT named.TrackId) AS tracks
FROM named JOIN rev ON named.TrackId = rev.TrackId
GROUP BY named.composer
