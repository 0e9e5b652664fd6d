-- Jaccard similarity of playlists sharing at least one track.
WITH m AS (SELECT DISTINCT PlaylistId, TrackId FROM playlisttrack
           WHERE PlaylistId IS NOT NULL AND TrackId IS NOT NULL),
s AS (SELECT PlaylistId, count(*) AS n FROM m GROUP BY PlaylistId),
p AS (SELECT a.PlaylistId AS playlist_a, b.PlaylistId AS playlist_b, count(*) AS shared
      FROM m a JOIN m b ON a.TrackId = b.TrackId AND a.PlaylistId < b.PlaylistId GROUP BY 1, 2)
SELECT p.playlist_a, p.playlist_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM p JOIN s sa ON p.playlist_a = sa.PlaylistId JOIN s sb ON p.playlist_b = sb.PlaylistId
