-- Artist names held by two or more distinct ids.
SELECT Name, count(*) AS id_count, list_sort(list(ArtistId)) AS ids
FROM (SELECT DISTINCT Name, ArtistId FROM artist WHERE Name IS NOT NULL AND ArtistId IS NOT NULL)
GROUP BY Name HAVING count(*) >= 2
