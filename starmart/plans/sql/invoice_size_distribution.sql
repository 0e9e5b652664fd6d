-- Invoices per number of distinct lines (0 for invoices without lines).
WITH ids AS (SELECT DISTINCT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL),
n AS (SELECT InvoiceId, count(*) AS c FROM (SELECT DISTINCT * FROM invoiceline) GROUP BY InvoiceId)
SELECT coalesce(n.c, 0) AS line_count, count(*) AS invoices
FROM ids LEFT JOIN n ON ids.InvoiceId = n.InvoiceId GROUP BY 1
