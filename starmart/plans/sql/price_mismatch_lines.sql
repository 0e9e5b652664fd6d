-- Lines sold at a price other than the track's (smallest) catalog price.
WITH p AS (SELECT TrackId, min(UnitPrice) AS catalog_price FROM track
           WHERE TrackId IS NOT NULL AND UnitPrice IS NOT NULL GROUP BY TrackId)
SELECT l.InvoiceLineId, l.TrackId, l.UnitPrice, p.catalog_price,
       CAST(l.UnitPrice - p.catalog_price AS DECIMAL(11,2)) AS difference
FROM invoiceline l JOIN p ON l.TrackId = p.TrackId
WHERE l.UnitPrice IS NOT NULL AND l.UnitPrice <> p.catalog_price
