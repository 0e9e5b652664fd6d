-- Daily units of every track on at least one percent of the dated, tracked lines.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
k AS (SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate, i.BillingCountry,
             l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount
      FROM l JOIN i ON l.InvoiceId = i.InvoiceId),
b AS (SELECT * FROM k WHERE TrackId IS NOT NULL AND InvoiceDate IS NOT NULL),
hot AS (SELECT TrackId FROM b GROUP BY TrackId HAVING count(*) >= 0.01 * (SELECT count(*) FROM b)),
d AS (SELECT InvoiceDate, count(*) AS n FROM b GROUP BY InvoiceDate)
SELECT b.TrackId, b.InvoiceDate AS sale_date, CAST(sum(b.Quantity) AS BIGINT) AS units,
       count(*) AS lines, count(*) / any_value(d.n) AS share
FROM b JOIN hot ON b.TrackId = hot.TrackId JOIN d ON b.InvoiceDate = d.InvoiceDate
GROUP BY b.TrackId, b.InvoiceDate
