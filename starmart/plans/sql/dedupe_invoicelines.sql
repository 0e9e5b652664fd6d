-- Distinct invoice line rows with their number of copies.
SELECT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity, count(*) AS dup_count
FROM invoiceline GROUP BY ALL
