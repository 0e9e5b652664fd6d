-- Invoice rows and totals per weekday, 1 Sunday to 7 Saturday.
SELECT CAST(dayofweek(InvoiceDate) + 1 AS INTEGER) AS dayOfWeek, dayname(InvoiceDate) AS day_name,
       count(*) AS invoices, CAST(sum(Total) AS DECIMAL(20,2)) AS total_sum
FROM invoice GROUP BY 1, 2
