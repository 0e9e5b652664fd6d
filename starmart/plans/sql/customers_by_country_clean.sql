-- Distinct customers per normalised country, with the number of raw spellings.
WITH b AS (SELECT *, upper(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS n FROM buyer)
SELECT CASE WHEN n = '' OR n = 'NULL' THEN NULL ELSE n END AS country,
       count(DISTINCT CustomerId) AS customers,
       count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS raw_variants
FROM b GROUP BY 1
ORDER BY customers DESC, country ASC NULLS LAST
