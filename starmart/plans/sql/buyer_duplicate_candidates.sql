-- Customer ids sharing an e-mail address, ignoring case and outer spaces.
WITH k AS (SELECT DISTINCT lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS email_key, CustomerId
           FROM buyer WHERE CustomerId IS NOT NULL)
SELECT email_key, count(*) AS id_count, list_sort(list(CustomerId)) AS ids
FROM k WHERE email_key IS NOT NULL AND email_key <> '' AND email_key <> 'null'
GROUP BY email_key HAVING count(*) >= 2
