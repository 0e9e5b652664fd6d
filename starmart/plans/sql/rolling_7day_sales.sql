-- Daily totals over the whole date range, a trailing seven-day sum and a running total.
WITH i AS (SELECT DISTINCT * FROM invoice WHERE InvoiceDate IS NOT NULL),
d AS (SELECT InvoiceDate AS sale_date, sum(coalesce(Total, 0)) AS day_total FROM i GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(InvoiceDate), max(InvoiceDate), INTERVAL 1 DAY)) AS DATE)
               AS sale_date FROM i),
daily AS (SELECT cal.sale_date, CAST(coalesce(d.day_total, 0) AS DECIMAL(20,2)) AS day_total
          FROM cal LEFT JOIN d ON cal.sale_date = d.sale_date)
SELECT sale_date, day_total,
       CAST(sum(day_total) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS sum_7d,
       CAST(sum(day_total) OVER (ORDER BY sale_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2))
            AS running_total
FROM daily
