-- Monthly cohort retention of customers by first purchase month.
WITH m AS (SELECT DISTINCT CustomerId, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM invoice
           WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL),
c AS (SELECT CustomerId, min(month) AS cohort_month FROM m GROUP BY CustomerId),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (SELECT c.cohort_month,
             CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month)
                  AS INTEGER) AS months_after,
             count(*) AS active
      FROM m JOIN c ON m.CustomerId = c.CustomerId GROUP BY 1, 2)
SELECT a.cohort_month, a.months_after, s.cohort_size, a.active, a.active / s.cohort_size AS share
FROM a JOIN s ON a.cohort_month = s.cohort_month
