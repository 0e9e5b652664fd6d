-- Distinct playlist memberships whose playlist and track exist.
SELECT DISTINCT pt.PlaylistId, pt.TrackId FROM playlisttrack pt
WHERE pt.PlaylistId IN (SELECT PlaylistId FROM playlist) AND pt.TrackId IN (SELECT TrackId FROM track)
