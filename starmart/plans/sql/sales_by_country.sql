-- Invoices and totals per billing country, trimmed and upper-cased.
SELECT upper(regexp_replace(BillingCountry, '^\s+|\s+$', '', 'g')) AS country, count(*) AS invoices,
       CAST(sum(Total) AS DECIMAL(20,2)) AS total_sum
FROM (SELECT DISTINCT * FROM invoice) GROUP BY 1
ORDER BY total_sum DESC NULLS LAST, country ASC NULLS LAST
