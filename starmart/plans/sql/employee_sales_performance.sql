-- Sales per support rep through the customers assigned to them.
WITH r AS (SELECT CustomerId, min(SupportRepId) AS SupportRepId FROM buyer WHERE CustomerId IS NOT NULL
           GROUP BY CustomerId),
e AS (SELECT EmployeeId, min(LastName) AS LastName, min(FirstName) AS FirstName FROM employee
      WHERE EmployeeId IS NOT NULL GROUP BY EmployeeId),
s AS (SELECT r.SupportRepId, count(DISTINCT i.CustomerId) AS customers, count(DISTINCT i.InvoiceId) AS invoices,
             CAST(sum(i.Total) AS DECIMAL(20,2)) AS total_sum
      FROM (SELECT DISTINCT * FROM invoice) i LEFT JOIN r ON i.CustomerId = r.CustomerId
      GROUP BY r.SupportRepId)
SELECT s.SupportRepId, e.LastName, e.FirstName, s.customers, s.invoices, s.total_sum
FROM s LEFT JOIN e ON s.SupportRepId = e.EmployeeId
ORDER BY total_sum DESC NULLS LAST, SupportRepId ASC NULLS LAST
