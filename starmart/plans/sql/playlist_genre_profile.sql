-- Each playlist's distinct existing tracks per genre (smallest genre id of the track)
-- and the genre's share of the playlist's tracks.
WITH genre_of AS (
    SELECT TrackId, min(GenreId) AS GenreId FROM track WHERE TrackId IS NOT NULL GROUP BY TrackId
),
genre_name AS (
    SELECT GenreId, min(Name) AS Genre FROM genre WHERE GenreId IS NOT NULL GROUP BY GenreId
),
members AS (
    SELECT DISTINCT PlaylistId, TrackId FROM playlisttrack
    WHERE PlaylistId IS NOT NULL AND TrackId IS NOT NULL
),
cells AS (
    SELECT members.PlaylistId, genre_of.GenreId, count(*) AS tracks
    FROM members JOIN genre_of USING (TrackId)
    GROUP BY members.PlaylistId, genre_of.GenreId
)
SELECT cells.PlaylistId, cells.GenreId, genre_name.Genre, cells.tracks,
       cells.tracks / sum(cells.tracks) OVER (PARTITION BY cells.PlaylistId) AS share
FROM cells LEFT JOIN genre_name USING (GenreId)
