-- Refund invoices (negative totals) per month.
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month_start, count(*) AS refunds,
       CAST(sum(Total) AS DECIMAL(20,2)) AS refund_sum
FROM (SELECT DISTINCT * FROM invoice) WHERE Total < 0 GROUP BY 1
