-- Distinct track rows per whole minute of length.
SELECT CAST(floor(Milliseconds / 60000) AS BIGINT) AS minute, count(DISTINCT TrackId) AS tracks,
       avg(Bytes) AS avg_bytes
FROM (SELECT DISTINCT * FROM track) GROUP BY 1
