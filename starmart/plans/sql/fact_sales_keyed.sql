-- Line-grain fact on the real keys: distinct lines joined to each distinct invoice row.
WITH l AS (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL),
i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL),
r AS (SELECT CustomerId, min(SupportRepId) AS SupportRepId FROM buyer
      WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, r.SupportRepId,
       CAST(strftime(i.InvoiceDate, '%Y%m%d') AS INTEGER) AS date_key,
       l.UnitPrice, l.Quantity, CAST(l.UnitPrice * l.Quantity AS DECIMAL(20,2)) AS line_amount,
       i.Total
FROM l JOIN i ON l.InvoiceId = i.InvoiceId LEFT JOIN r ON i.CustomerId = r.CustomerId
