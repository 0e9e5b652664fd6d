"""Catalog reports: playlists, artists' catalogs, track lengths, the playlist bridge.

Playlist 1 holds over a quarter of all memberships, so per-playlist counts
are built from distinct (playlist, track) pairs and grouped aggregates, which
Spark combines map-side; no step sorts one playlist's tracks in one task.

Each ``<name>_job(spark, root)`` reads the source tables below ``root`` and
returns the result of the function it is named after, as a lazy DataFrame
(jobs whose result must be stored write it first and return the stored copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.relational import smallest_per_key
from starmart.sources.tables import Sources


def track_playlist_bridge(playlisttrack: DataFrame, playlist: DataFrame, track: DataFrame) -> DataFrame:
    """Distinct (playlist, track) pairs whose playlist and track both exist."""
    playlists = playlist.select("PlaylistId").where(F.col("PlaylistId").isNotNull())
    tracks = track.select("TrackId").where(F.col("TrackId").isNotNull())
    return (playlisttrack.where(F.col("PlaylistId").isNotNull() & F.col("TrackId").isNotNull())
            .select("PlaylistId", "TrackId").distinct()
            .join(playlists, "PlaylistId", "left_semi").join(tracks, "TrackId", "left_semi")
            .select("PlaylistId", "TrackId"))


def playlist_stats(playlist: DataFrame, playlisttrack: DataFrame, track: DataFrame,
                   album: DataFrame) -> DataFrame:
    """Per playlist: distinct existing tracks, distinct artists, total playing time."""
    names = smallest_per_key(playlist, "PlaylistId", ["Name"])
    lengths = smallest_per_key(track, "TrackId", ["Milliseconds"])
    members = (playlisttrack.where(F.col("PlaylistId").isNotNull() & F.col("TrackId").isNotNull())
               .select("PlaylistId", "TrackId").distinct()
               .join(lengths, "TrackId"))
    counts = members.groupBy("PlaylistId").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("Milliseconds").alias("total_ms"))
    album_artist = (track.select("TrackId", "AlbumId").where(F.col("AlbumId").isNotNull()).distinct()
                    .join(album.select("AlbumId", "ArtistId").where(F.col("ArtistId").isNotNull())
                          .distinct(), "AlbumId")
                    .select("TrackId", "ArtistId").distinct())
    artists = (members.select("PlaylistId", "TrackId").join(album_artist, "TrackId")
               .select("PlaylistId", "ArtistId").distinct()
               .groupBy("PlaylistId").agg(F.count(F.lit(1)).alias("artists")))
    return (names.join(counts, "PlaylistId", "left").join(artists, "PlaylistId", "left")
            .select("PlaylistId", "Name",
                    F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks"),
                    F.coalesce(F.col("artists"), F.lit(0)).cast("bigint").alias("artists"),
                    F.coalesce(F.col("total_ms"), F.lit(0)).cast("bigint").alias("total_ms")))


def artist_catalog_size(artist: DataFrame, album: DataFrame, track: DataFrame) -> DataFrame:
    """Per artist id: albums and tracks the catalog holds (zeros when none)."""
    names = smallest_per_key(artist, "ArtistId", ["Name"])
    albums = (album.select("ArtistId", "AlbumId")
              .where(F.col("ArtistId").isNotNull() & F.col("AlbumId").isNotNull()).distinct())
    album_counts = albums.groupBy("ArtistId").agg(F.count(F.lit(1)).alias("albums"))
    track_counts = (track.select("AlbumId", "TrackId")
                    .where(F.col("AlbumId").isNotNull() & F.col("TrackId").isNotNull()).distinct()
                    .join(albums, "AlbumId").select("ArtistId", "TrackId").distinct()
                    .groupBy("ArtistId").agg(F.count(F.lit(1)).alias("tracks")))
    return (names.join(album_counts, "ArtistId", "left").join(track_counts, "ArtistId", "left")
            .select("ArtistId", "Name",
                    F.coalesce(F.col("albums"), F.lit(0)).cast("bigint").alias("albums"),
                    F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks")))


def track_length_buckets(track: DataFrame) -> DataFrame:
    """Histogram of distinct track rows by whole minutes of length."""
    return (track.distinct()
            .groupBy(F.floor(F.col("Milliseconds") / 60000).cast("bigint").alias("minute"))
            .agg(F.countDistinct("TrackId").alias("tracks"),
                 F.avg("Bytes").cast("double").alias("avg_bytes")))


def playlist_genre_profile(playlisttrack: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Each playlist's distinct existing tracks per genre and the genre's share of them.

    A track's genre is its smallest non-NULL GenreId; tracks without one form
    the NULL genre. The playlist totals are a window over the per-(playlist,
    genre) counts, a table bounded by the number of genres per playlist.
    """
    genre_of = smallest_per_key(track, "TrackId", ["GenreId"])
    names = smallest_per_key(genre, "GenreId", ["Name"], ["Genre"])
    cells = (playlisttrack.where(F.col("PlaylistId").isNotNull() & F.col("TrackId").isNotNull())
             .select("PlaylistId", "TrackId").distinct()
             .join(genre_of, "TrackId")
             .groupBy("PlaylistId", "GenreId").agg(F.count(F.lit(1)).alias("tracks")))
    total = F.sum("tracks").over(Window.partitionBy("PlaylistId"))
    return (cells.join(names, "GenreId", "left")
            .select("PlaylistId", "GenreId", "Genre", "tracks",
                    (F.col("tracks") / total).cast("double").alias("share")))


# ---------------------------------------------------------------- jobs


def track_playlist_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return track_playlist_bridge(src.playlisttrack, src.playlist, src.track)


def playlist_stats_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return playlist_stats(src.playlist, src.playlisttrack, src.track, src.album)


def artist_catalog_size_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return artist_catalog_size(src.artist, src.album, src.track)


def playlist_genre_profile_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return playlist_genre_profile(src.playlisttrack, src.track, src.genre)


def track_length_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return track_length_buckets(Sources(spark, root).track)
