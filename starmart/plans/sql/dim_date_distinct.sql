-- One calendar row per distinct invoice date, Monday = 1.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS dayOfWeek,
       CASE isodow(d) WHEN 1 THEN 'Pondelok' WHEN 2 THEN 'Utorok' WHEN 3 THEN 'Streda'
            WHEN 4 THEN 'Štvrtok' WHEN 5 THEN 'Piatok' WHEN 6 THEN 'Sobota'
            WHEN 7 THEN 'Nedeľa' END AS dayOfWeekAsString,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM (SELECT DISTINCT InvoiceDate AS d FROM invoice WHERE InvoiceDate IS NOT NULL)
