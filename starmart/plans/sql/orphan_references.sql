-- Rows, NULL references and dangling references per implied foreign key.
SELECT 'album.ArtistId->artist.ArtistId' AS relation, count(*) AS rows, count(*) FILTER (WHERE ArtistId IS NULL) AS null_refs,
       count(*) FILTER (WHERE ArtistId IS NOT NULL AND ArtistId NOT IN (SELECT ArtistId FROM artist WHERE ArtistId IS NOT NULL)) AS dangling FROM album
UNION ALL SELECT 'track.AlbumId->album.AlbumId', count(*), count(*) FILTER (WHERE AlbumId IS NULL),
       count(*) FILTER (WHERE AlbumId IS NOT NULL AND AlbumId NOT IN (SELECT AlbumId FROM album WHERE AlbumId IS NOT NULL)) FROM track
UNION ALL SELECT 'track.GenreId->genre.GenreId', count(*), count(*) FILTER (WHERE GenreId IS NULL),
       count(*) FILTER (WHERE GenreId IS NOT NULL AND GenreId NOT IN (SELECT GenreId FROM genre WHERE GenreId IS NOT NULL)) FROM track
UNION ALL SELECT 'track.MediaTypeId->mediatype.MediaTypeId', count(*), count(*) FILTER (WHERE MediaTypeId IS NULL),
       count(*) FILTER (WHERE MediaTypeId IS NOT NULL AND MediaTypeId NOT IN (SELECT MediaTypeId FROM mediatype WHERE MediaTypeId IS NOT NULL)) FROM track
UNION ALL SELECT 'playlisttrack.PlaylistId->playlist.PlaylistId', count(*), count(*) FILTER (WHERE PlaylistId IS NULL),
       count(*) FILTER (WHERE PlaylistId IS NOT NULL AND PlaylistId NOT IN (SELECT PlaylistId FROM playlist WHERE PlaylistId IS NOT NULL)) FROM playlisttrack
UNION ALL SELECT 'playlisttrack.TrackId->track.TrackId', count(*), count(*) FILTER (WHERE TrackId IS NULL),
       count(*) FILTER (WHERE TrackId IS NOT NULL AND TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL)) FROM playlisttrack
UNION ALL SELECT 'invoiceline.TrackId->track.TrackId', count(*), count(*) FILTER (WHERE TrackId IS NULL),
       count(*) FILTER (WHERE TrackId IS NOT NULL AND TrackId NOT IN (SELECT TrackId FROM track WHERE TrackId IS NOT NULL)) FROM invoiceline
UNION ALL SELECT 'invoiceline.InvoiceId->invoice.InvoiceId', count(*), count(*) FILTER (WHERE InvoiceId IS NULL),
       count(*) FILTER (WHERE InvoiceId IS NOT NULL AND InvoiceId NOT IN (SELECT InvoiceId FROM invoice WHERE InvoiceId IS NOT NULL)) FROM invoiceline
UNION ALL SELECT 'invoice.CustomerId->buyer.CustomerId', count(*), count(*) FILTER (WHERE CustomerId IS NULL),
       count(*) FILTER (WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM buyer WHERE CustomerId IS NOT NULL)) FROM invoice
UNION ALL SELECT 'buyer.SupportRepId->employee.EmployeeId', count(*), count(*) FILTER (WHERE SupportRepId IS NULL),
       count(*) FILTER (WHERE SupportRepId IS NOT NULL AND SupportRepId NOT IN (SELECT EmployeeId FROM employee WHERE EmployeeId IS NOT NULL)) FROM buyer
