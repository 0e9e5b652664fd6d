-- Invoices, customers and summed totals per calendar month; repeated invoice rows once.
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month_start,
       count(DISTINCT InvoiceId) AS invoices, count(DISTINCT CustomerId) AS customers,
       CAST(sum(Total) AS DECIMAL(20,2)) AS total_sum
FROM (SELECT DISTINCT * FROM invoice) GROUP BY 1
