-- Albums and tracks per artist id in the catalog.
WITH a AS (SELECT ArtistId, min(Name) AS Name FROM artist WHERE ArtistId IS NOT NULL GROUP BY ArtistId),
al AS (SELECT DISTINCT ArtistId, AlbumId FROM album WHERE ArtistId IS NOT NULL AND AlbumId IS NOT NULL),
nal AS (SELECT ArtistId, count(*) AS albums FROM al GROUP BY ArtistId),
ntr AS (SELECT al.ArtistId, count(DISTINCT t.TrackId) AS tracks FROM track t JOIN al ON t.AlbumId = al.AlbumId
        WHERE t.TrackId IS NOT NULL GROUP BY al.ArtistId)
SELECT a.ArtistId, a.Name, coalesce(nal.albums, 0) AS albums, coalesce(ntr.tracks, 0) AS tracks
FROM a LEFT JOIN nal ON a.ArtistId = nal.ArtistId LEFT JOIN ntr ON a.ArtistId = ntr.ArtistId
