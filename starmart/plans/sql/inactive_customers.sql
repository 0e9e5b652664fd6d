-- Customers without a purchase in the 365 days before the latest invoice date.
WITH as_of AS (SELECT max(InvoiceDate) AS d FROM invoice),
last AS (SELECT CustomerId, max(InvoiceDate) AS last_date FROM invoice WHERE CustomerId IS NOT NULL
         GROUP BY CustomerId),
b AS (SELECT DISTINCT CustomerId FROM buyer WHERE CustomerId IS NOT NULL)
SELECT b.CustomerId, last.last_date, CAST((SELECT d FROM as_of) - last.last_date AS INTEGER) AS days_inactive
FROM b LEFT JOIN last ON b.CustomerId = last.CustomerId
WHERE last.last_date IS NULL OR (SELECT d FROM as_of) - last.last_date > 365
