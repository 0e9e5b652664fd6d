-- Per playlist: distinct existing tracks, distinct artists and total playing time.
WITH p AS (SELECT PlaylistId, min(Name) AS Name FROM playlist WHERE PlaylistId IS NOT NULL GROUP BY PlaylistId),
t AS (SELECT TrackId, min(Milliseconds) AS ms FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId),
m AS (SELECT DISTINCT pt.PlaylistId, pt.TrackId, t.ms FROM playlisttrack pt JOIN t ON pt.TrackId = t.TrackId
      WHERE pt.PlaylistId IS NOT NULL),
ta AS (SELECT DISTINCT tr.TrackId, al.ArtistId FROM track tr JOIN album al ON tr.AlbumId = al.AlbumId
       WHERE al.ArtistId IS NOT NULL),
c AS (SELECT PlaylistId, count(*) AS tracks, sum(ms) AS total_ms FROM m GROUP BY PlaylistId),
a AS (SELECT m.PlaylistId, count(DISTINCT ta.ArtistId) AS artists FROM m JOIN ta ON m.TrackId = ta.TrackId
      GROUP BY m.PlaylistId)
SELECT p.PlaylistId, p.Name, coalesce(c.tracks, 0) AS tracks, coalesce(a.artists, 0) AS artists,
       CAST(coalesce(c.total_ms, 0) AS BIGINT) AS total_ms
FROM p LEFT JOIN c ON p.PlaylistId = c.PlaylistId LEFT JOIN a ON p.PlaylistId = a.PlaylistId
