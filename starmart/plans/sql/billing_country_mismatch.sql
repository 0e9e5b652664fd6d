-- Invoices billed to none of the customer's recorded countries.
WITH c AS (SELECT DISTINCT CustomerId, upper(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS cc FROM buyer
           WHERE CustomerId IS NOT NULL AND Country IS NOT NULL),
i AS (SELECT row_number() OVER () AS rn, InvoiceId, CustomerId,
             upper(regexp_replace(BillingCountry, '^\s+|\s+$', '', 'g')) AS billing_country
      FROM (SELECT DISTINCT * FROM invoice) WHERE BillingCountry IS NOT NULL)
SELECT i.InvoiceId, i.CustomerId, i.billing_country, min(c.cc) AS customer_country
FROM i JOIN c ON i.CustomerId = c.CustomerId
GROUP BY i.rn, i.InvoiceId, i.CustomerId, i.billing_country
HAVING NOT bool_or(c.cc = i.billing_country)
