-- Invoices whose total is NULL or differs from the sum of their distinct lines.
WITH l AS (SELECT InvoiceId, sum(CASE WHEN UnitPrice IS NOT NULL AND Quantity IS NOT NULL
                                      THEN UnitPrice * Quantity END) AS s, count(*) AS n
           FROM (SELECT DISTINCT * FROM invoiceline WHERE InvoiceId IS NOT NULL) GROUP BY InvoiceId),
j AS (SELECT i.InvoiceId, i.Total, CAST(coalesce(l.s, 0) AS DECIMAL(20,2)) AS lines_total,
             coalesce(l.n, 0) AS line_count
      FROM (SELECT DISTINCT * FROM invoice WHERE InvoiceId IS NOT NULL) i
      LEFT JOIN l ON i.InvoiceId = l.InvoiceId)
SELECT InvoiceId, Total, lines_total, line_count, CAST(Total - lines_total AS DECIMAL(20,2)) AS difference
FROM j WHERE Total IS NULL OR Total <> lines_total
