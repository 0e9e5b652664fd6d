-- One row per distinct track row with its resolved names and playlist count.
WITH al AS (SELECT AlbumId, min(Title) AS Album, min(ArtistId) AS ArtistId FROM album
            WHERE AlbumId IS NOT NULL GROUP BY AlbumId),
ar AS (SELECT ArtistId, min(Name) AS Artist FROM artist WHERE ArtistId IS NOT NULL GROUP BY ArtistId),
g AS (SELECT GenreId, min(Name) AS Genre FROM genre WHERE GenreId IS NOT NULL GROUP BY GenreId),
m AS (SELECT MediaTypeId, min(Name) AS MediaType FROM mediatype WHERE MediaTypeId IS NOT NULL
      GROUP BY MediaTypeId),
p AS (SELECT TrackId, count(DISTINCT PlaylistId) AS n FROM playlisttrack
      WHERE TrackId IS NOT NULL AND PlaylistId IS NOT NULL GROUP BY TrackId)
SELECT t.TrackId, t.Name, t.Composer, t.Milliseconds, t.Bytes, t.UnitPrice, al.Album, ar.Artist,
       g.Genre, m.MediaType, coalesce(p.n, 0) AS playlist_count
FROM (SELECT DISTINCT * FROM track WHERE TrackId IS NOT NULL) t
LEFT JOIN al ON t.AlbumId = al.AlbumId LEFT JOIN ar ON al.ArtistId = ar.ArtistId
LEFT JOIN g ON t.GenreId = g.GenreId LEFT JOIN m ON t.MediaTypeId = m.MediaTypeId
LEFT JOIN p ON t.TrackId = p.TrackId
